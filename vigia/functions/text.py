"""Text cleaning expressions for place names and free-text report fields.

Every function here returns a Column built from Spark's native string
functions, so the work stays inside whole-stage code generation. Tables of
characters are generated from :mod:`unicodedata` at import time.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfkd_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Tables for compatibility decomposition followed by ASCII filtering.

    Characters whose NFKD form keeps exactly one ASCII character map to it in a
    translate table; those that keep several, such as ``™``, are returned
    separately. Everything else that is not ASCII is deleted by :func:`fold_ascii`.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        kept = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode()
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        elif kept:
            multi.append((ch, kept))
    return "".join(src), "".join(dst), multi


_NFKD_SRC, _NFKD_DST, _NFKD_MULTI = _nfkd_tables()


def fold_ascii(c: Column | str) -> Column:
    """Unicode compatibility decomposition, then every non-ASCII character deleted.

    ``'São 1º'`` becomes ``'Sao 1o'``. NFD (canonical) decomposition differs
    only for compatibility characters such as ``º``; for accented letters both
    forms agree, so this one expression serves data and search terms alike.
    """
    x = _col(c)
    out = F.translate(x, _NFKD_SRC, _NFKD_DST)
    several = F.str_to_map(F.lit("\x01".join(f"{ch}\x02{rep}" for ch, rep in _NFKD_MULTI)), F.lit("\x01"), F.lit("\x02"))
    # Few texts hold characters without a single counterpart; only those are looked up one by one.
    rest = F.array_join(F.transform(F.regexp_extract_all(out, F.lit("(?s)."), F.lit(0)), lambda ch: F.when(
        F.octet_length(ch) == 1, ch).otherwise(F.coalesce(F.try_element_at(several, ch), F.lit("")))), "")
    # Pure ASCII text (one byte per character) is already folded: skip the table work for it.
    return F.when(F.length(x) == F.octet_length(x), x).when(F.length(out) == F.octet_length(out), out).otherwise(rest)


def fold_ascii_canonical(c: Column | str) -> Column:
    """Canonical (NFD) decomposition with non-ASCII deleted: ``'São 1º'`` gives ``'Sao 1'``.

    Canonical decomposition only splits letters from combining marks, so the
    translate table is restricted to characters whose NFD form starts with an
    ASCII letter.
    """
    src, dst = [], []
    for ch, kept in zip(_NFKD_SRC, _NFKD_DST):
        nfd = unicodedata.normalize("NFD", ch)
        if nfd[0] == kept and nfd[0].isascii():
            src.append(ch)
            dst.append(kept)
    out = F.translate(_col(c), "".join(src), "".join(dst))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "")


# Saint prefixes folded to "s." in place keys, applied in this order.
SAINT_TOKENS = ["sao ", "sto ", "santa ", "santo ", "s. "]


def place_key(c: Column | str) -> Column:
    """Normalized place name used to join cities, neighborhoods and streets.

    Folds to lower ASCII, then for each saint token in turn replaces every
    occurrence by ``s.``; if the text then starts with the token's bare form
    (``sao``, ``santo`` ...), every occurrence of that bare form becomes ``s.``
    too. The rule is literal and ignores word boundaries (``santos`` gives
    ``s.s``), which keeps keys identical to the served place index. It runs as
    one ``aggregate`` over the token list so the expression stays linear in size.
    """
    base = F.lower(fold_ascii(c))
    tokens = F.array(*[F.lit(t) for t in SAINT_TOKENS])

    def step(acc: Column, tok: Column) -> Column:
        replaced = F.replace(acc, tok, F.lit("s."))
        bare = F.rtrim(tok)
        return F.when(F.startswith(replaced, bare), F.replace(replaced, bare, F.lit("s."))).otherwise(replaced)

    # A null name stays null: every step of the fold maps null to null.
    return F.aggregate(tokens, base, step)


# Fixed accent map of the cleaning job: these upper-case letters lose their accent.
ACCENTED_UPPER = "ÁÉÍÓÚÇÃÕÀÈÌÒÙÂÊÎÔÛÑ"
PLAIN_UPPER = "AEIOUCAOAEIOUAEIOUN"


def strip_accents_upper(c: Column | str) -> Column:
    """Upper-case, then replace the fixed set of accented capitals by plain ones.

    Other characters (``Ü``, ``º``) are kept on purpose: the cleaning job uses
    this fixed map rather than a Unicode decomposition.
    """
    return F.translate(F.upper(_col(c)), ACCENTED_UPPER, PLAIN_UPPER)


# Saint prefixes abbreviated by the cleaning job; the first one found wins.
SAINT_PREFIXES_UPPER = ["SAO ", "SANTO ", "SANTA ", "STO.", "S. "]


def abbreviate_saints(c: Column | str) -> Column:
    """Replace every occurrence of the first saint prefix the text contains by ``S.``."""
    x = _col(c)
    expr = x
    for tok in reversed(SAINT_PREFIXES_UPPER):
        expr = F.when(F.contains(x, F.lit(tok)), F.replace(x, F.lit(tok), F.lit("S."))).otherwise(expr)
    return expr


# Street-type abbreviations: a prefix word and the abbreviation that replaces it.
STREET_TYPES = [("ALAMEDA", "AL"), ("AVENIDA", "AV"), ("BECO", "B"), ("ESTRADA", "EST"),
                ("RODOVIA", "ROD"), ("TRAVESSA", "TV")]


def abbreviate_street_type(c: Column | str) -> Column:
    """``RUA`` anywhere becomes ``R``; otherwise a leading street-type word is abbreviated everywhere."""
    x = _col(c)
    expr = x
    for word, abbr in reversed(STREET_TYPES):
        expr = F.when(F.startswith(x, F.lit(word)), F.replace(x, F.lit(word), F.lit(abbr))).otherwise(expr)
    return F.when(F.contains(x, F.lit("RUA")), F.replace(x, F.lit("RUA"), F.lit("R"))).otherwise(expr)


def strip_state_suffix(c: Column | str) -> Column:
    """Text before the first ``-``, else before the first ``/``, trimmed: ``CAMPINAS -SP`` gives ``CAMPINAS``."""
    x = _col(c)
    cut = F.when(F.contains(x, F.lit("-")), F.substring_index(x, "-", 1)).when(
        F.contains(x, F.lit("/")), F.substring_index(x, "/", 1)).otherwise(x)
    return F.btrim(cut, F.lit(" "))


def upper_first(c: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased (``sAMSUNG`` gives ``Samsung``)."""
    x = _col(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def expand_saint_city(c: Column | str) -> Column:
    """Respell a folded city key for the postal directory.

    ``s.`` becomes ``sao ``, ``sto.`` becomes ``santo``, and the whole value
    ``sao andre`` then becomes ``santo andre``.
    """
    x = F.replace(F.replace(_col(c), F.lit("s."), F.lit("sao ")), F.lit("sto."), F.lit("santo"))
    return F.when(x == "sao andre", F.lit("santo andre")).otherwise(x)


def expand_saint_name(c: Column | str) -> Column:
    """Respell a folded neighborhood key: every ``s.`` becomes ``sao ``."""
    return F.replace(_col(c), F.lit("s."), F.lit("sao "))


def normalize_label(c: Column | str) -> Column:
    """Line breaks to spaces, whitespace runs to one space, upper-cased and trimmed."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def recode_exact(c: Column | str, mapping: dict[str, str | None]) -> Column:
    """Replace exact values by their mapping (possibly null); other values pass unchanged."""
    x = _col(c)
    expr = x
    for src, dst in reversed(list(mapping.items())):
        expr = F.when(x == F.lit(src), F.lit(dst).cast("string")).otherwise(expr)
    return expr


def recode_containing(c: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Replace the whole value by the label of the first rule whose fragment it contains (case-sensitive)."""
    x = _col(c)
    expr = x
    for fragment, label in reversed(rules):
        expr = F.when(F.contains(x, F.lit(fragment)), F.lit(label)).otherwise(expr)
    return expr
