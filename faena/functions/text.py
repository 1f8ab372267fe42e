"""Text cleaning as column expressions that run inside the JVM.

Farm names arrive as typed by people: padded, accented and sometimes in
decomposed Unicode (a base letter followed by combining marks).  Reports
join them on a folded key: the compatibility decomposition of the name with
combining marks removed and outer white space trimmed, case and inner
spaces kept.

Spark has no Unicode normalisation function, so the folding is a
``translate`` over a character map plus a regular expression, both built
once from the Unicode database of the running Python.  Letters of other
scripts are left unchanged; ligatures, numerals and signs such as ``ﬁ``,
``Ⅱ`` and ``№`` expand to several characters.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (Java's (?U)\s is the White_Space property).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_MARKS = r"\p{M}+"
# Only ASCII, accented Latin letters and accents of their own.  Java tries the members of a long
# character class one by one, so names are not searched for the many characters that expand.
_USUAL = r"^[\x00-\x7F\xC0-\xFF\u0300-\u036F]*\z"


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in text if not unicodedata.category(ch).startswith("M"))


def _is_plain(text: str) -> bool:
    """Whether a text holds nothing but Latin letters, digits, punctuation and symbols."""
    return all(ch.isascii() or unicodedata.category(ch)[0] in "PS" or "LATIN" in unicodedata.name(ch, "")
               for ch in text)


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Character maps of the folding rule, derived from ``unicodedata``.

    Returns ``(source, target, removed, expansions)``: ``source[i]`` folds
    to ``target[i]``; characters in ``removed`` fold to nothing; each
    ``(char, text)`` in ``expansions`` is a ligature, numeral or sign folding
    to several characters.
    """
    source, target, removed, expansions = [], [], [], []
    for ch in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFKD", ch)
        if decomposed == ch:
            continue
        folded = _strip_marks(decomposed)
        if folded == ch:
            continue
        if len(folded) == 1:
            source.append(ch)
            target.append(folded)
        elif not folded:
            if not unicodedata.category(ch).startswith("M"):
                removed.append(ch)
        elif _is_plain(folded):
            expansions.append((ch, folded))
    return "".join(source), "".join(target), "".join(removed), tuple(expansions)


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACE, "")


def fold_name(col: Column | str) -> Column:
    """Folded farm key: compatibility decomposition, marks dropped, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    source, target, removed, expansions = fold_tables()
    # No character that expands is a usual one, so only names with unusual ones are taken apart.
    # One literal holds the whole map, which is read once while the query is planned.
    table = F.str_to_map(F.lit("\x02".join(map("\x01".join, expansions))), F.lit("\x02"), F.lit("\x01"))
    letters = F.transform(F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(table, ch), ch))
    c = F.when(~c.rlike(_USUAL), F.array_join(letters, "")).otherwise(c)
    c = F.translate(c, source + removed, target)
    c = F.regexp_replace(c, _MARKS, "")
    return utrim(c)


def composite_label(types: list[str] | tuple[str, ...]) -> str:
    """Label of a composite type: distinct members in the caller's order, joined by '+'."""
    return "+".join(dict.fromkeys(types))


def distinct_members(types: list[str] | tuple[str, ...]) -> list[str]:
    """Members of a composite, each once, in the caller's order."""
    return list(dict.fromkeys(types))
