"""Title text functions: normalisation, tokens and word n-gram phrases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by normalisation: ASCII letters, digits and whitespace.
_NOT_KEPT = r"[^a-z0-9\s]"
_SPACES = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_title(c: Column | str) -> Column:
    """Lower-case, turn every character outside a-z, 0-9 and whitespace into a space,
    collapse whitespace runs to one space and trim. Accented letters therefore split words
    (``Café-Based`` -> ``caf based``)."""
    lowered = F.lower(_col(c))
    return F.trim(F.regexp_replace(F.regexp_replace(lowered, _NOT_KEPT, " "), _SPACES, " "))


def title_tokens(norm_title: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Words of a normalised title with at least two characters, minus ``stop_words``."""
    words = F.split(_col(norm_title), " ")
    kept = F.filter(words, lambda w: F.length(w) >= 2)
    stop = sorted(set(stop_words))
    if stop:
        stop_arr = F.array(*[F.lit(w) for w in stop])
        kept = F.filter(kept, lambda w: ~F.array_contains(stop_arr, w))
    return kept


def _grams(tokens: Column, n: int) -> Column:
    """Runs of ``n`` consecutive tokens: the token list zipped with its shifted copies.

    Only the ``n`` slices refer to ``tokens``; the lambdas see plain elements, so the
    token expression is evaluated a fixed number of times per row, not once per element.
    """
    size = F.size(tokens)
    length = size - (n - 1)
    joined = F.slice(tokens, 1, length)
    for k in range(1, n):
        joined = F.zip_with(joined, F.slice(tokens, k + 1, length),
                            lambda left, right: F.concat(left, F.lit(" "), right))
    # A negative slice length is an error, so short token lists yield no n-grams first.
    return F.when(size >= n, joined).otherwise(F.array().cast("array<string>"))


def word_ngrams(tokens: Column | str, sizes: Iterable[int] = (2, 3)) -> Column:
    """All runs of consecutive tokens of each size, in position order, sizes in turn."""
    tokens = _col(tokens)
    parts = [_grams(tokens, n) for n in sizes]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
