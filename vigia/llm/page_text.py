"""Main text of web pages: templates deduced from tokens that occur alike on all pages of a host."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import hash_words, mix64, prepare_workers
from vigia.runtime import fresh_dir, write_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|select)\b.*?(?:</\1\s*>|\Z)
                        |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[/!?a-z][^>]*>""", re.S | re.I | re.X)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that stand within a line: they neither end a block of text nor nest blocks.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OUTSIDE = frozenset("head nav footer aside form menu dialog button object".split())
_ARTICLE = frozenset(["article", "main"])
#: Words in class, id or role that mark parts around an article.
_AROUND = frozenset("ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                    "notice notification alert popup modal overlay sidebar menu nav navigation navbar breadcrumb breadcrumbs "
                    "footer comment comments disqus respond reply replies related recommended recommendations share sharing "
                    "social newsletter subscribe subscription signup login search widget pagination pager toolbar "
                    "contentinfo complementary".split())
#: Words that may stand beside one of these in a name (``site-footer``), unlike those of ``has-sidebar`` or ``comments-open``.
_PLAIN = frozenset("area bar block body bottom box container content global group inner item left links list main outer page panel "
                   "post primary right row secondary section site top web website wrap wrapper".split())
#: These mark the head of a page, or that of an article, which belongs to it.
_HEAD = frozenset(["header", "masthead", "banner"])
#: Begins the tokens that are texts, which no element path does.
_TEXT = "\n"


def _marks(tag: str) -> tuple[set[str], set[str]]:
    """The names in class, id and role of a tag, and the words of those names that mark a part around an article."""
    names = set(" ".join("".join(x) for x in _MARK.findall(tag)).lower().split()) if "=" in tag else set()
    around: set[str] = set()
    for name in names:
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words <= _AROUND | _HEAD | _PLAIN:
            around |= words & (_AROUND | _HEAD)
    return names, around


def page_blocks(page: str) -> tuple[list[tuple[str, str, bool, int]], list[str]]:
    """The text blocks of a page outside scripts, menus and the like, and the path of each element in the order they open.

    A block is (path, text, whether it lies in an article, number of elements
    opened before it ends); a path is the chain of open elements with their classes. Markup that isn't closed, or closes
    what isn't open, is taken as browsers do. An element that holds the page's
    first article, or a form around most of the text, is no part around it.
    """
    blocks: list[tuple[str, str, bool, int, tuple[int, ...]]] = []
    opened: list[str] = []
    # Of each open element: its name, its path, the numbers of the parts around an article that it lies in, and whether it is in one.
    stack: list[tuple[str, str, tuple[int, ...], bool]] = [("", "", (), False)]
    parts: list[str] = []
    holding: set[int] = set()
    anchored = False
    text: list[str] = []
    at = 0

    def close_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append((stack[-1][1], words, stack[-1][3], len(opened), stack[-1][2]))
            text.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        if not name:
            continue
        close_block()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in _VOID:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                stack.pop()
            elif stack[-1][0] == "p":
                stack.pop()
            _, path, around, article = stack[-1]
            names, marks = _marks(m[4])
            body = name in ("html", "body") or name in _ARTICLE or "main" in names
            if not body and (name in _OUTSIDE or marks - _HEAD or (not article and (name == "header" or marks))):
                around = (*around, len(parts))
                parts.append(name)
            if body and name not in ("html", "body") and not anchored:
                anchored = True
                holding.update(around)
            path = f"{path}/{name}" + (f".{'.'.join(sorted(names))}" if names else "")
            opened.append(path)
            if not m[4].endswith("/") or name not in ("path", "circle"):
                stack.append((name, path, around, article or name in _ARTICLE or "main" in names))
    text.append(page[at:])
    close_block()
    below = Counter({i: 0 for i in range(len(parts))})
    for _, words, _, _, around in blocks:
        below.update(dict.fromkeys(around, len(words)))
    whole = sum(len(b[1]) for b in blocks)
    holding.update(i for i, name in enumerate(parts) if name == "form" and 2 * below[i] > whole)
    return [b[:4] for b in blocks if holding.issuperset(b[4])], opened


def host_of(url):
    """The host name in a URL column, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_tokens(page: str) -> tuple[list[tuple[str, str, bool, int]], np.ndarray]:
    """The blocks of a page, and the numbers of its tokens in page order: even for element paths, odd for texts outside articles."""
    blocks, opened = page_blocks(page)
    tokens, at = [], 0
    for _, text, article, place in blocks:
        if not article:
            tokens += [*opened[at:place], _TEXT + text]
            at = place
    tokens += opened[at:]
    numbers = mix64(hash_words([t.encode("utf-8", "replace") for t in tokens])) & ~np.uint64(1)
    return blocks, (numbers | np.array([t[0] == _TEXT for t in tokens], dtype=np.uint64)).view(np.int64)


@lru_cache(maxsize=1000)
def read_template(template: str) -> tuple[dict[int, tuple[int, int]], dict[int, int]]:
    """Class and place of each role in a template as :func:`deduce_templates` writes it, and the last place of each class."""
    places = {int(role): (int(name), int(place)) for role, name, place in (x.split(":") for x in template.split())}
    last: dict[int, int] = {}
    for name, place in places.values():
        last[name] = max(place, last.get(name, 0))
    return places, last


def token_roles(tokens: list[int], template: str) -> list[tuple[int, int, tuple[int, int] | None]]:
    """Of each token of a page its role, the innermost class around it (0: none) and its own class and place, if it has them.

    A role is a token in one slot: the stretch from one place of a class to the
    next. Equal tokens in different slots play different roles.
    """
    places, last = read_template(template)
    found: list[tuple[int, int, tuple[int, int] | None]] = []
    opened: list[tuple[int, int]] = []  # Classes that have begun, and the slot that each lies in.
    slot = 0
    for token in tokens:
        role, outside, depth = hash((token, slot)), slot, len(opened)
        mine = places.get(role)
        for i in range(len(opened) - 1, -1, -1) if mine is None else ():
            name, beyond = opened[i]
            near = places.get(hash((token, beyond)))
            if near is not None and near[0] == name:
                role, outside, depth, mine = hash((token, beyond)), beyond, i, near
                break
        if mine is not None:
            del opened[depth:]
            slot = outside
            if mine[1] < last[mine[0]]:
                opened.append((mine[0], outside))
                slot = hash(mine)
        found.append((role, opened[-1][0] if opened else 0, mine))
    return found


def out_of_order(places: list[tuple[int, int]]) -> set[int]:
    """Positions in ``places`` outside its longest ascending subsequence."""
    tails: list[tuple[int, int]] = []
    ends: list[int] = []
    before = []
    for i, place in enumerate(places):
        k = bisect_left(tails, place)
        tails[k:k + 1], ends[k:k + 1] = [place], [i]
        before.append(ends[k - 1] if k else -1)
    left, i = set(range(len(places))), ends[-1] if ends else -1
    while i >= 0:
        left.remove(i)
        i = before[i]
    return left


def role_vectors(sequences: DataFrame) -> DataFrame:
    """What the pages of each host (``host``, ``name``, ``tokens``, ``template``) say of the roles outside its template.

    ``vector`` is a fingerprint of the role's occurrence vector, the number of its
    occurrences on each page: the exclusive or of a hash of each (page, number).
    It is put together in any order, so no task needs all pages of a host.
    ``first`` adds up where the role first occurs. Roles of the template appear
    only if they are ``astray``: out of the order of their class on a page.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows: dict[tuple[str, int], list] = {}
            for host, name, tokens, template in zip(frame["host"], frame["name"], frame["tokens"], frame["template"], strict=True):
                tokens = tokens.tolist()
                seen: dict[int, list] = {}
                classes: dict[int, list[tuple[tuple[int, int], int]]] = {}
                for i, (token, (role, around, mine)) in enumerate(zip(tokens, token_roles(tokens, template or ""), strict=True)):
                    mark = seen.setdefault(role, [0, i, around, bool(token & 1), mine is None])
                    mark[0] += 1
                    if mine is not None:
                        classes.setdefault(mine[0], []).append(((mark[0], mine[1]), role))
                for role, (n, first, around, text, free) in seen.items():
                    if free:
                        row = rows.setdefault((host, role), [around, text, 0, 0, 0, False])
                        row[2] ^= hash((name, n))
                        row[3] += 1
                        row[4] += first
                for members in classes.values():
                    for i in out_of_order([place for place, _ in members]):
                        rows[host, members[i][1]] = [0, False, 0, 0, 0, True]
            yield pd.DataFrame([(*k, *r) for k, r in rows.items()], columns=["host", "role", "around", "text", "vector", "pages", "first", "astray"])

    parts = sequences.mapInPandas(count, "host string, role long, around long, text boolean, vector long, pages long, first long, astray boolean")
    return parts.groupBy("host", "role").agg(
        F.max("around").alias("around"), F.bool_or("text").alias("text"), F.expr("bit_xor(vector)").alias("vector"),
        F.sum("pages").alias("pages"), F.sum("first").alias("first"), F.bool_or("astray").alias("astray"))


def _next_classes(roles: DataFrame, members: DataFrame, hosts: DataFrame, min_share: float, min_pages: int) -> DataFrame:
    """The members of the largest new class in each class's slots, ordered by where they first occur."""
    settled = roles.where("astray").select("host").distinct()
    often = roles.join(settled, "host", "left_anti").join(members.select("host", "role"), ["host", "role"], "left_anti").join(
        hosts, "host").where((F.col("pages") >= min_share * F.col("all")) & (F.col("pages") >= min_pages))
    known = members.where("place >= 0").select("host", "vector", F.lit(True).alias("known")).distinct()
    classes = often.groupBy("host", "around", "vector", "pages").agg(
        F.sort_array(F.collect_list(F.struct("first", "role", "text"))).alias("tokens"), F.count_if(~F.col("text")).alias("markup"))
    size = F.size("tokens")
    valid = classes.join(known, ["host", "vector"], "left").where(((F.col("markup") > 0) & (size > 1)) | F.col("known"))
    best = valid.groupBy("host", "around").agg(F.max_by(F.struct("vector", "tokens"), F.struct(size, "pages", "vector")).alias("best"))
    return best.select("host", F.xxhash64("around", "best.vector", F.col("best.tokens")[0]["role"]).alias("class"), "best.vector",
                       F.posexplode("best.tokens").alias("place", "token")).select("host", "token.role", "class", "place", "vector")


def deduce_templates(pages: DataFrame, min_share: float = 0.9, min_pages: int = 10) -> DataFrame:
    """One row per host with a template: ``template``, the role, class and place of each token that belongs to it.

    Tokens with the same occurrence vector form an equivalence class. A class is
    valid if it stands on ``min_share`` of the host's different pages, on
    ``min_pages`` at least, and holds markup or comes as often as a valid
    class: its texts then come and go with elements of the page, as those of
    a template do. Its tokens must have one order on all pages; those out of
    order leave it. A valid class parts the page into slots, and equal tokens in
    different slots are told apart from then on. So further classes show, each
    nested in one slot, until no slot has a new one. A story that many pages
    carry has a vector of its own and stays.

    A page has a bounded number of tokens, so at most 1 / ``min_share`` times as
    many can be valid on a host, however many pages it has.
    """
    spark = pages.sparkSession

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names = mix64(hash_words([p.encode("utf-8", "replace") for p in frame["html"]])).view(np.int64)
            yield pd.DataFrame({"host": frame["host"], "name": names, "tokens": [page_tokens(p)[1] for p in frame["html"]]})

    # Equal pages count once.
    sequences = pages.where("html is not null").mapInPandas(read, "host string, name long, tokens array<long>")
    sequences = write_table(sequences.dropDuplicates(["host", "name"]), fresh_dir(spark, "page_tokens"))
    hosts = sequences.groupBy("host").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") >= min_pages)
    hosts = write_table(hosts, fresh_dir(spark, "page_hosts"))
    members = spark.createDataFrame([], "host string, role long, class long, place int, vector long")
    templates = spark.createDataFrame([], "host string, template string")
    while True:
        known = sequences.join(hosts.select("host"), "host", "left_semi").join(templates, "host", "left")
        roles = write_table(role_vectors(known), fresh_dir(spark, "token_roles"))
        astray = roles.where("astray").select("host", "role", "astray")
        found = write_table(_next_classes(roles, members, hosts, min_share, min_pages), fresh_dir(spark, "token_classes"))
        if found.isEmpty() and astray.isEmpty():
            return templates
        # Tokens that left their class keep a place below all others, so that they don't come back.
        kept = members.join(astray, ["host", "role"], "left").withColumn("place", F.when(F.col("astray"), -1).otherwise(F.col("place")))
        members = write_table(kept.drop("astray").unionByName(found), fresh_dir(spark, "template_members"))
        templates = members.where("place >= 0").groupBy("host").agg(
            F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "role", "class", "place"))), " ").alias("template"))


def main_text(page: str, template: str, tokens_of=page_tokens) -> str:
    """The blocks of a page in the slots of its host's template, one per line; those of its articles, if it has any."""
    blocks, tokens = tokens_of(page) if template else (page_blocks(page)[0], None)
    if any(b[2] for b in blocks):
        return "\n".join(b[1] for b in blocks if b[2])
    if not template:
        return "\n".join(b[1] for b in blocks)
    tokens = tokens.tolist()
    free = [mine is None for token, (_, _, mine) in zip(tokens, token_roles(tokens, template), strict=True) if token & 1]
    return "\n".join(b[1] for b, stays in zip(blocks, free, strict=True) if stays)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      **limits) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page: the article without what stands around it.

    A null page counts as empty and has an empty text. Pages without a host in
    their URL share one template.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host_of(F.col(url_col)).alias("host"))
    templates = write_table(deduce_templates(named.select("host", "html"), **limits), fresh_dir(spark, "templates"))

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, template in batches:
            yield pd.Series([main_text(p or "", t or "") for p, t in zip(page, template, strict=True)], dtype=object)

    text = F.pandas_udf(extract, "string")
    return named.join(templates, "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text("html", "template").alias("text"))
