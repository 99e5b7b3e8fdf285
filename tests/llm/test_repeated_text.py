import random

import pytest

from busspark.llm import repeated_text
from busspark.llm.repeated_text import decoded, front_coded, merged, remove_repeats
from tests.llm.rows import ODD, documents


def brute_force(texts):
    """Removed spans and remaining bytes of each text, window by window."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\x01" * 100
            seen.add(window)
        spans = sum(1 for i, own in enumerate(gone) if own and (i == 0 or not gone[i - 1]))
        found.append((sum(gone), spans, bytes(byte for byte, own in zip(data, gone) if not own)))
    return found


@pytest.mark.parametrize("common", [repeated_text.COMMON, 2])
def test_only_repeated_strings_go(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    draw = random.Random(8)
    made = lambda n: "".join(draw.choices("abcdé ", k=n))
    shared = [made(draw.randrange(80, 400)) for _ in range(6)]
    texts = [made(draw.randrange(0, 200)) + draw.choice(shared) + made(draw.randrange(0, 90)) + draw.choice(shared)[7:] for _ in range(60)]
    texts += texts[:5] + [ODD[5][:700], "ab" * 300, "xab" * 90, *ODD[:5], *ODD[6:]]
    df = documents(spark, texts).repartition(5)
    found = sorted(remove_repeats(df).collect())
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == brute_force(texts)
    assert remove_repeats(df.limit(0)).count() == 0


def test_merge_keeps_order_and_shared_prefixes():
    draw = random.Random(2)
    runs = [sorted((bytes(draw.choices(b"ab", k=draw.randrange(9))), (run, i, 0, 0, 0)) for i in range(30)) for run in range(7)]
    found = list(merged([decoded(*front_coded(run)) for run in runs]))
    assert [(text, origin) for _, text, origin in found] == sorted(own for run in runs for own in run)
    for (_, a, _), (shared, b, _) in zip(found, found[1:]):
        assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1] or a == b == a[:shared]
