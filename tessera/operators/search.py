"""Search predicates evaluated in a distributed scan, without an index.

An *exact* field is compared as a whole value, case-sensitively.  A
*tokenised* field is lower-cased and split on every character that is not a
Unicode letter or digit.  Every predicate is a Column, so several combine with
``&`` and Catalyst evaluates them in one filter next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import search_tokens, wildcard_to_like


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_exact(col: Column | str, value) -> Column:
    return F.coalesce(_col(col) == F.lit(value), F.lit(False))


def search_term(col: Column | str, term: str) -> Column:
    """The tokenised field holds ``term`` (compared lower-cased).

    A cheap substring test on the lower-cased text runs first and the
    tokenising split only for rows that pass it.
    """
    t = F.lower(F.lit(term))
    lowered = F.lower(_col(col))
    return F.coalesce(lowered.contains(t) & F.exists(search_tokens(_col(col)), lambda x: x == t), F.lit(False))


def search_wildcard(col: Column | str, pattern: str) -> Column:
    """Whole-value wildcard match: ``*`` any run, ``?`` one character, case-sensitive."""
    return F.coalesce(_col(col).like(wildcard_to_like(pattern)), F.lit(False))


def search_range(col: Column | str, lo=None, hi=None, numeric: bool = True) -> Column:
    """Inclusive range, either end open.

    With ``numeric`` the field is read as a number (text that is not one
    fails); otherwise values are compared as text in code-point order.
    """
    c = _col(col).try_cast("double") if numeric else _col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def allowed_edits(term: str, similarity: float) -> int:
    """Edits allowed for a fuzzy term: min(2, floor((1 - similarity) * len(term)))."""
    import math
    return min(2, math.floor((1.0 - similarity) * len(term) + 1e-9))


def search_fuzzy(col: Column | str, term: str, similarity: float = 0.5) -> Column:
    """Whole value within the allowed number of single-character edits of ``term``.

    Insertions, deletions and substitutions count one each (a swap counts two).
    A length test prunes most rows before the bounded edit distance runs.
    """
    e = allowed_edits(term, similarity)
    c = _col(col)
    near_length = F.abs(F.length(c) - F.lit(len(term))) <= F.lit(e)
    return F.coalesce(near_length & (F.levenshtein(c, F.lit(term), e) >= 0), F.lit(False))


def search_word_wildcard(col: Column | str, pattern: str) -> Column:
    """Some whole token of the field matches ``pattern`` (``*`` any run, ``?`` one character), ignoring case."""
    like = wildcard_to_like(pattern.lower())
    return F.coalesce(F.exists(search_tokens(_col(col)), lambda t: t.like(like)), F.lit(False))


def search_proximity(col: Column | str, terms: Sequence[str], slop: int) -> Column:
    """Terms at distinct token positions p_i with max(p_i - i) - min(p_i - i) <= slop.

    The text is split once.  Around each place of the first term only the
    positions within ``slop`` are looked up for the others, so the work grows
    with the length of the text.
    """
    if not terms:
        return F.lit(True)
    wanted = [F.lower(F.lit(t)) for t in terms]

    def choose(tokens: Column, chosen: list[Column]) -> Column:
        i = len(chosen)
        if i == len(terms):
            shifted = [p - F.lit(k) for k, p in enumerate(chosen)]
            return (F.greatest(*shifted) - F.least(*shifted) <= F.lit(slop)) if i > 1 else F.lit(True)
        nearby = F.sequence(chosen[0] + F.lit(i - slop), chosen[0] + F.lit(i + slop))

        def fits(p: Column) -> Column:
            free = F.lit(True)
            for other in chosen:
                free = free & (p != other)
            return free & F.coalesce(F.get(tokens, p) == wanted[i], F.lit(False)) & choose(tokens, chosen + [p])
        return F.exists(nearby, fits)

    def near(tokens: Column) -> Column:
        places = F.filter(F.transform(tokens, lambda t, k: F.when(t == wanted[0], k)), lambda k: k.isNotNull())
        return F.exists(places, lambda p: choose(tokens, [p]))

    required = F.lit(True)
    for t in wanted:
        required = required & F.lower(_col(col)).contains(t)
    # An array of one token list gives the list a name inside the expression.
    return F.coalesce(required & F.exists(F.array(search_tokens(_col(col))), near), F.lit(False))


def name_part_prefix(col: Column | str, prefix: str) -> Column:
    """Some white-space separated part of the value starts with ``prefix``, ignoring case."""
    parts = F.split(_col(col), "[ \\t\\n\\r\\f]+")
    p = F.lower(F.lit(prefix))
    return F.coalesce(F.exists(parts, lambda x: F.startswith(F.lower(x), p)), F.lit(False))
