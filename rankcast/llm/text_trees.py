"""Fingerprints of documents as Merkle trees over their sections and paragraphs.

Sections are parted by blank lines and paragraphs by line breaks. A paragraph's digest comes from its text, a section's from
its paragraphs' digests and the root from the sections'. Equal roots mean equal texts. Where roots differ, only branches with differing
digests are followed, down to the paragraphs that were edited. Each paragraph also keeps short hashes of its sentences, so that two
fingerprints show how much text they share without the texts. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece of a paragraph: a sentence, or 40 characters of a longer one.
PIECE = r"[^.!?。！？]{1,40}[.!?。！？]*|[.!?。！？]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _combined(parts: Column) -> Column:
    return F.sha2(F.array_join(F.transform(parts, lambda p: p["digest"]), ","), 256)


def text_tree(text: Column) -> Column:
    """The tree of a text: ``root`` and ``sections``, each with ``digest`` and ``paragraphs``, each with ``digest`` and ``pieces``.

    A null text has the tree of an empty one, which is one empty paragraph without pieces. Every character counts, white space too.
    """

    def paragraph(p: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), lambda piece: F.hash(piece).bitwiseAND(F.lit(0xFFFFFF)))
        return F.struct(F.sha2(p, 256).alias("digest"), pieces.alias("pieces"))

    def section(s: Column) -> Column:
        return _with(F.transform(F.split(s, "\n", -1), paragraph), lambda parts: F.struct(_combined(parts).alias("digest"), parts.alias("paragraphs")))

    whole = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)
    return _with(whole, lambda parts: F.struct(_combined(parts).alias("root"), parts.alias("sections")))


def _pieces(tree: Column) -> Column:
    return F.flatten(F.flatten(F.transform(tree["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def fingerprint(tree: Column) -> Column:
    """A tree as a string: its root, and six hexadecimal digits for each piece in order."""
    pieces = F.transform(_pieces(tree), lambda p: F.substr(F.hex(p + 0x1000000), F.lit(2)))
    return F.concat_ws(":", tree["root"], F.array_join(pieces, ""))


def likeness(a: Column, b: Column) -> Column:
    """How much of two trees is alike, from 0 to 1: 1 for equal roots, else the share of the distinct pieces of the larger that the other has too."""
    return F.when(a["root"] == b["root"], 1.0).otherwise(
        _with(F.struct(F.array_distinct(_pieces(a)).alias("a"), F.array_distinct(_pieces(b)).alias("b")), lambda p: F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(p["a"]), F.size(p["b"]), F.lit(1)))
    )


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: an array of ``section`` and ``paragraph``, counted from 0 in ``new``.

    Sections found anywhere in the old tree are passed over whole, and so are paragraphs of the other sections that an old
    section has. Moved text is thus no edit. Removed text leaves no place in ``new`` and is found with the arguments exchanged. Equal trees give an empty array.
    """
    digests = lambda parts: F.transform(parts, lambda p: p["digest"])

    def differing(known: Column) -> Column:
        def within(s: Column, i: Column) -> Column:
            places = F.transform(s["paragraphs"], lambda p, j: F.when(~F.array_contains(known["paragraphs"], p["digest"]), F.struct(i.alias("section"), j.alias("paragraph"))))
            return F.when(~F.array_contains(known["sections"], s["digest"]), F.filter(places, lambda p: p.isNotNull())).otherwise(F.array().cast("array<struct<section:int,paragraph:int>>"))

        return F.flatten(F.transform(new["sections"], within))

    known = F.struct(digests(old["sections"]).alias("sections"), F.flatten(F.transform(old["sections"], lambda s: digests(s["paragraphs"]))).alias("paragraphs"))
    return _with(known, differing)
