"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A section ends with an empty line and a paragraph with a line break. The leaves are the parts of a
paragraph: sentences, cut after 48 characters. A leaf is hashed, and every node above is the hash of
its children, so the roots of two texts are equal only if the texts are. A fingerprint holds the
root and the first digits of every leaf in its place: ``root section;section``, where a section is
``paragraph,paragraph`` and a paragraph is its leaves joined. So two fingerprints also tell how much
the texts share and in which paragraphs they differ, without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hexadecimal digits kept of each leaf.
_DIGITS = 6
_ROOT = 64

_FINGERPRINT = r"""
transform(array(transform(filter(split({text}, '(?<=\\n\\n)'), s -> s != ''), section ->
  transform(array(transform(filter(split(section, '(?<=\\n)'), p -> p != ''), paragraph ->
    transform(array(transform(regexp_extract_all(paragraph, '[^.!?]{{1,48}}+[.!?]*+|[.!?]++', 0), part -> sha2(part, 256))), leaves ->
      struct(sha2(array_join(leaves, ''), 256) as node, array_join(transform(leaves, leaf -> left(leaf, {digits})), '') as codes))[0])), paragraphs ->
    struct(sha2(array_join(paragraphs.node, ''), 256) as node, array_join(paragraphs.codes, ',') as codes))[0])), sections ->
  concat(sha2(array_join(sections.node, ''), 256), ' ', array_join(sections.codes, ';')))[0]
"""


def fingerprint(text: str) -> Column:
    """The fingerprint of the column named ``text``; null counts as the empty text."""
    return F.expr(_FINGERPRINT.format(text=f"coalesce(`{text}`, '')", digits=_DIGITS))


def same_text(a: Column, b: Column) -> Column:
    """Whether two fingerprints belong to equal texts: their roots are equal."""
    return F.substring(a, 1, _ROOT) == F.substring(b, 1, _ROOT)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substr(print_, F.lit(_ROOT + 2)), F.lit(f"[0-9a-f]{{{_DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """The share of different leaves that two fingerprints have in common, from 0 to 1.

    It is taken of the text with more leaves. Equal texts give 1.
    """
    ours, theirs = _leaves(a), _leaves(b)
    most = F.greatest(F.size(ours), F.size(theirs))
    return F.when(same_text(a, b), 1.0).when(most == 0, 0.0).otherwise(F.size(F.array_intersect(ours, theirs)) / most)


def changed_paragraphs(a: str, b: str) -> Column:
    """Where two fingerprint columns differ: structs (section, paragraph), both from 0.

    Equal sections are skipped whole. A paragraph that only one text has counts as changed.
    """
    sides = f"split(substr(`{a}`, {_ROOT + 2}), ';'), split(substr(`{b}`, {_ROOT + 2}), ';')"
    return F.expr(f"""
      flatten(transform(zip_with({sides}, (x, y) -> struct(x, y)), (s, i) ->
        if(s.x <=> s.y, array(), transform(filter(transform(
          zip_with(coalesce(split(s.x, ','), array()), coalesce(split(s.y, ','), array()), (x, y) -> x <=> y),
          (same, j) -> struct(i as section, j as paragraph, same)), p -> not p.same), p -> struct(p.section, p.paragraph)))))""")
