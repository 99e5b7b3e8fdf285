"""Document fingerprints that tell where two texts differ.

A text is a tree: sections end at a blank line, paragraphs at a line end, and
passages after eight words or a sentence. Each node's hash is taken over its
children's hashes. Equal roots mean equal texts; below differing roots, equal
branches need no further look, so a comparison leads straight to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Empty matches after a blank line that text follows, and after every line end.
SECTION_START = r"(?<=\n\n)(?!\n)"
PARAGRAPH_START = r"(?<=\n)"
#: Up to eight words with the space after them, fewer at the end of a sentence. Text without
#: spaces is cut after forty characters.
PASSAGE = r"(?:\S{1,40}+(?<![.!?])\s++){0,7}\S{1,40}+\s*+|\s++"
#: Characters of each passage's hash that a fingerprint holds.
SHORT = 8
ROOT = 32


def _node(children: Column) -> Column:
    return F.md5(F.array_join(children, ""))


def fingerprint(text: Column) -> Column:
    """Root hash of a text, then `/` before each section and a space between its paragraphs.

    A paragraph is written as the first eight hex digits of each passage's
    hash. Null counts as empty. The length is about a fifth of the text's.
    """
    sections = F.split(F.coalesce(text, F.lit("")), SECTION_START)
    tree = F.transform(
        sections,
        lambda section: F.transform(
            F.split(section, PARAGRAPH_START),
            lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(PASSAGE), F.lit(0)), F.md5),
        ),
    )

    def written(nodes: Column) -> Column:
        root = _node(F.transform(nodes, lambda section: _node(F.transform(section, _node))))
        short = F.transform(
            nodes,
            lambda section: F.array_join(
                F.transform(section, lambda own: F.array_join(F.transform(own, lambda hashed: F.left(hashed, F.lit(SHORT))), "")), " "
            ),
        )
        return F.concat(root, F.lit("/"), F.array_join(short, "/"))

    # The tree is bound once here; written out twice, it would be computed twice.
    return F.transform(F.array(tree), written)[0]


def _sections(print_: Column) -> Column:
    return F.split(F.substring(print_, ROOT + 2, 2**31 - 1), "/")


def _passages(print_: Column) -> Column:
    body = F.substring(print_, ROOT + 2, 2**31 - 1)
    return F.array_distinct(F.regexp_extract_all(body, F.lit(f"[0-9a-f]{{{SHORT}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct passages that two fingerprints have in common, 0 to 1.

    Twice the common ones over the sum of both. Equal roots give 1, texts without a common passage 0.
    """
    pair = F.struct(_passages(one).alias("a"), _passages(other).alias("b"))
    shared = F.transform(
        F.array(pair),
        lambda both: F.coalesce(
            2.0 * F.size(F.array_intersect(both["a"], both["b"])) / F.nullif(F.size(both["a"]) + F.size(both["b"]), F.lit(0)),
            F.lit(0.0),
        ),
    )[0]
    return F.when(F.left(one, F.lit(ROOT)) == F.left(other, F.lit(ROOT)), F.lit(1.0)).otherwise(shared)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where `after` differs: an array of (`section`, `paragraph`), counted from 0.

    Sections that `before` holds unchanged, wherever they stand, are passed
    over whole; in the others, so are such paragraphs. Removed text leaves no
    entry; swap the arguments to find it.
    """
    known = F.struct(
        _sections(before).alias("sections"),
        F.split(F.regexp_replace(F.substring(before, ROOT + 2, 2**31 - 1), "/", " "), " ").alias("paragraphs"),
    )

    def changed(held: Column) -> Column:
        def inside(section: Column, i: Column) -> Column:
            numbered = F.transform(
                F.split(section, " "),
                lambda paragraph, j: F.struct(i.alias("section"), j.alias("paragraph"), paragraph.alias("own")),
            )
            new = F.filter(numbered, lambda x: ~F.array_contains(held["paragraphs"], x["own"]))
            kept = F.array_contains(held["sections"], section)
            return F.transform(F.filter(new, lambda x: ~kept), lambda x: F.struct(x["section"], x["paragraph"]))

        return F.flatten(F.transform(_sections(after), inside))

    same = F.left(before, F.lit(ROOT)) == F.left(after, F.lit(ROOT))
    return F.transform(F.array(known), lambda held: F.filter(changed(held), lambda x: ~same))[0]


def fingerprint_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `n_chars` (code points) and `fingerprint` of every row's whole text.

    Null text counts as empty. Rows are treated one by one: repeated and null
    ids are kept, equal texts get equal fingerprints, an empty table gives no rows, and other
    columns are ignored. A very long text needs memory for about five times its length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(
        F.col(id_col).alias("id"),
        F.char_length(text).cast("long").alias("n_chars"),
        fingerprint(text).alias("fingerprint"),
    )
