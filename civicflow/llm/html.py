"""Main text of web pages by wrappers inferred from pages of the same host.

Pages of a host share a template. Its wrapper is a union-free regular expression over
tags and text slots, found by aligning token streams one after another: consecutive
equal tag groups become a repeated group, tags that only one side has an optional
group, and differing texts a slot; texts that stay equal belong to the template. The
wrapper shows which container holds the article, and that container's text is taken
from every page, without menus, notices, adverts, forms and comments inside it.

Pages of a host that use the same kinds of containers follow one template. Its wrapper
is learnt from up to ``SAMPLE`` of them and applied to all. Class names and ids that
not all of these share are slots: they may differ on every page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.llm.urls import url_host
from civicflow.session import work_dir

SAMPLE = 8
#: Longest group of tokens that is recognised as repeated.
GROUP = 24
#: Characters of plain text from which a doubtful container of a page without a template is prose.
PROSE = 200

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/>])[^>]*/>
    |<(script|style|template|noscript|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(svg|object|select|button)(?=[\s/>])[^>]*>(?:.*?</\2\s*>)?
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""", re.S | re.I | re.X)
_NAME = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_DIGITS = re.compile("[0-9]+")
_CONTAINERS = frozenset("html body div section article main aside nav header footer form ul ol dl table blockquote figure details".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr del label".split())
#: Names of containers that are never part of an article.
_FOREIGN = re.compile(
    r"(?:^|\s)(?:(?:(?:user|reader)[_-])?comments?(?:[_-](?:area|form|list|section|thread))?|ads?(?:[_-](?:banner|box|slot|unit))?"
    r"|advert\w*|cookies?|newsletter|sidebar|sponsor\w*)(?:$|\s)", re.I)
#: Names that many pages give to such containers, and some to parts of an article.
_DOUBTFUL = re.compile(
    r"(?:^|[\s._-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|masthead|nav|navbar|navigation|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s._-])", re.I)
_ARTICLE = re.compile(r"^(?:article|main)\b|[\s._-](?:article|main|content|post|entry|story)(?:$|[\s._-])", re.I)


@dataclass
class Token:
    """A tag (``<div intro`` or ``>div``) or a text (``#``) of a page or wrapper."""
    key: str
    text: str | None = None
    size: int = 0
    group: str = ""


@dataclass
class Wrapper:
    """What a template says about its pages: the ``path`` of containers down to the
    article, the class names and ids that all pages have, and texts that stay equal."""
    path: list[str] = field(default_factory=list)
    names: frozenset[str] = frozenset()
    fixed: frozenset[str] = frozenset()

    def part(self, container: str) -> str:
        return shared_part(container, self.names)


def shared_part(container: str, names: frozenset[str]) -> str:
    """A container by its tag and the names that its template states; ``*`` stands for
    names that vary."""
    tag, *own = container.split(" ")
    return " ".join([tag, *([x for x in own if x in names] or ["*"] * bool(own))])


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Tags and decoded texts in page order; scripts, styles and comments are left out."""
    for m in _TOKEN.finditer(page):
        if m["text"]:
            yield "#", html.unescape(m["text"]) if "&" in m["text"] else m["text"]
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["close"]:
                yield ">", tag
            elif tag in _CONTAINERS:
                names = " ".join(x.strip("\"'") for x in _NAME.findall(m["rest"]))
                yield "<", " ".join([tag, *_DIGITS.sub("0", names).split()])
            else:
                yield "<", tag


def _name(part: str) -> str:
    return part.partition(" ")[0]


def _boilerplate(part: str, within: bool) -> bool:
    """Whether a container holds no article text; a header may ``within`` an article."""
    name, _, rest = part.partition(" ")
    return name in ("nav", "aside", "footer", "form") or name == "header" and not within or bool(rest and _FOREIGN.search(rest))


def _doubtful(part: str) -> bool:
    return bool(_DOUBTFUL.search(part.partition(" ")[2]))


def _close(stack: list[str], tag: str) -> None:
    """Leave the innermost open container of this name, with all inside it."""
    for i in range(len(stack) - 1, -1, -1):
        if _name(stack[i]) == tag:
            del stack[i:]
            return


def _merged(a: Token, b: Token, group: str = "") -> Token:
    return Token(a.key, a.text if a.text == b.text else None, max(a.size, b.size), group or a.group or b.group)


def fold(page: Iterable[Token]) -> list[Token]:
    """Turn each run of equal tag groups into one repeated group while reading."""
    out: list[Token] = []
    for token in page:
        out.append(token)
        for n in range(1, min(GROUP, len(out) // 2) + 1):
            if out[-n].key[0] == "<" and all(out[-k].key == out[-k - n].key for k in range(1, n + 1)):
                last = out[-n:]
                del out[-n:]
                out[-n:] = [_merged(a, b, "+") for a, b in zip(out[-n:], last)]
                break
    return out


def align(wrapper: list[Token], page: list[Token]) -> list[Token]:
    """Generalise a wrapper so that it also fits the page."""
    out: list[Token] = []
    match = SequenceMatcher(None, [x.key for x in wrapper], [x.key for x in page], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            out += [_merged(x, y) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            out += [Token(x.key, x.text, x.size, x.group or "?") for x in (*wrapper[a:b], *page[c:d])]
    return out


def infer(pages: list[str]) -> tuple[list[Token], frozenset[str]]:
    """The wrapper of pages with the same template, and the names that all of them have."""
    pages = list(dict.fromkeys(pages))
    named = [{x for kind, value in tokens(page) if kind == "<" for x in value.split(" ")[1:]} for page in pages]
    names = frozenset(set.intersection(*named) if named else ())
    wrapper: list[Token] | None = None
    for page in pages:
        stream = fold(Token("#", value.strip(), len(value)) if kind == "#" else Token(kind + (shared_part(value, names) if kind == "<" else value))
                      for kind, value in tokens(page) if kind != "#" or value.strip())
        wrapper = stream if wrapper is None else align(wrapper, stream)
    return wrapper or [], names


def article_path(wrapper: list[Token], several: bool) -> list[str]:
    """The container with the article: the article-like one with the most text, if that is
    a good part of the page's, or the innermost one with most of the text that varies
    between pages. That one is not repeated: what repeats is a section of the article."""
    weight: dict[tuple[str, ...], int] = defaultdict(int)
    repeated: set[tuple[str, ...]] = set()
    stack: list[str] = []
    linked = False
    for token in wrapper:
        name = token.key[1:]
        if token.key[0] == "<":
            linked = linked or name == "a"
            if _name(name) in _CONTAINERS:
                stack.append(name)
                if token.group == "+" or tuple(stack[:-1]) in repeated:
                    repeated.add(tuple(stack))
        elif token.key[0] == ">":
            linked = linked and name != "a"
            _close(stack, name)
        elif not linked:
            within = [False]
            for x in stack:
                within.append(within[-1] or bool(_ARTICLE.search(x)))
            if not any(_boilerplate(x, y) or not y and _doubtful(x) for x, y in zip(stack, within)) and (
                    within[-1] or not several or token.text is None):
                for depth in range(len(stack) + 1):
                    weight[tuple(stack[:depth])] += token.size
    total = weight[()]
    named = [x for x in weight if x and _ARTICLE.search(x[-1]) and weight[x] > 0.3 * total]
    if named:
        return list(max(named, key=lambda x: (weight[x], -len(x))))
    return list(max((x for x in weight if weight[x] > 0.7 * total and x not in repeated), key=len, default=()))


def learn(pages: list[str]) -> Wrapper:
    """Where the article is on pages with the same template. Two pages may agree by
    chance, so texts count as fixed only from three on."""
    tokens_, names = infer(pages)
    several = len(set(pages)) > 2
    fixed = frozenset(x.text for x in tokens_ if x.text and not x.group) if several else frozenset()
    return Wrapper(article_path(tokens_, several), names, fixed)


@dataclass
class _Doubt:
    """A container inside an article whose name suggests otherwise: its text stays if it
    is mostly neither links nor the same on all pages."""
    depth: int
    start: int
    prose: int = 0
    other: int = 0


def text_below(page: str, wrapper: Wrapper) -> str:
    """Text of the containers at the wrapper's path, blocks joined by one space."""
    root, stack, parts, skipped, links = wrapper.path, [], [], [], 0
    doubts: list[_Doubt] = []
    inside = not root

    def settle(depth: int) -> None:
        while doubts and doubts[-1].depth > depth:
            doubt = doubts.pop()
            if doubt.prose <= max(doubt.other, 0 if wrapper.fixed else PROSE):
                del parts[doubt.start:]
                parts.append(" ")
            elif doubts:
                doubts[-1].prose += doubt.prose
                doubts[-1].other += doubt.other

    for kind, value in tokens(page):
        if kind == "#":
            if inside and not skipped:
                parts.append(value)
                if doubts and (text := value.strip()):
                    if links or text in wrapper.fixed:
                        doubts[-1].other += len(text)
                    else:
                        doubts[-1].prose += len(text)
            continue
        tag = _name(value)
        if tag == "a":
            links = int(kind == "<")
        if tag not in _INLINE:
            parts.append(" ")
        if tag in _CONTAINERS:
            if kind == "<":
                stack.append(value)
                if len(stack) == len(root):
                    inside = [wrapper.part(x) for x in stack] == root
                elif inside and not skipped:
                    if _boilerplate(value, bool(root)):
                        skipped.append(len(stack))
                    elif _doubtful(value):
                        doubts.append(_Doubt(len(stack), len(parts)))
            else:
                _close(stack, tag)
                while skipped and skipped[-1] > len(stack):
                    skipped.pop()
                settle(len(stack))
                inside = inside and len(stack) >= len(root)
    settle(-1)
    return " ".join("".join(parts).split())


def main_text(page: str | None, wrapper: Wrapper | None = None) -> str:
    """The article of a page; pages that do not follow their template are read by a
    wrapper of their own."""
    if not page:
        return ""
    return (text_below(page, wrapper) if wrapper and wrapper.path else "") or text_below(page, learn([page]))


_WRAPPER = pa.schema([("of_host", pa.string()), ("of_template", pa.int64()), ("path", pa.list_(pa.string())),
                      ("names", pa.list_(pa.string())), ("fixed", pa.list_(pa.string()))])


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = learn(row["samples"])
            yield pa.RecordBatch.from_pylist([{"of_host": row["of_host"], "of_template": row["of_template"], "path": found.path,
                                               "names": sorted(found.names), "fixed": sorted(found.fixed)}], _WRAPPER)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "html", 4 * W.BLOCK):
            known: dict[tuple, Wrapper] = {}
            texts = []
            for i, key in enumerate(zip(part.column("host").to_pylist(), part.column("template").to_pylist())):
                if key not in known:
                    path, names, fixed = (part.column(x)[i].as_py() or [] for x in ("path", "names", "fixed"))
                    known[key] = Wrapper(path, frozenset(names), frozenset(fixed))
                texts.append(main_text(part.column("html")[i].as_py(), known[key]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])


def template(page: str) -> Column:
    """A hash of the kinds of containers on a page: tags with their first class name,
    each counted once, digits read as 0. Ids and further classes often name the page."""
    tags = F.regexp_extract_all(page, F.lit(r"(?i)<((?:article|aside|div|footer|form|header|main|nav|section)(?=[\s/>])[^>]*)"), F.lit(1))
    kind = lambda x: F.concat_ws(" ", F.lower(F.regexp_extract(x, "^[A-Za-z]+", 0)), F.regexp_replace(
        F.regexp_extract(x, r"""(?i)\sclass\s*=\s*["']?\s*([^\s"'>]+)""", 1), "[0-9]+", "0"))
    return F.xxhash64(F.array_sort(F.array_distinct(F.transform(tags, kind))))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, empty if there is none.
    Null html counts as empty, pages without a host count as one host; other columns
    are not read. page_id must be unique and not null. The choice of samples and the
    wrappers go through the checkpoint folder: read back, their sizes are known, and
    Spark moves the pages themselves only if these tables are too large to broadcast.
    """
    spark = pages.sparkSession
    W.small_batches(spark)
    folder = work_dir(spark, "wrappers")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = pages.select("page_id", "url", "html", url_host("url").alias("host"), template("html").alias("template"))
    order = F.xxhash64("page_id")
    chosen = (rows.where("html is not null")
              .groupBy(F.col("host").alias("of_host"), F.col("template").alias("of_template"), F.pmod(order, F.lit(SAMPLE)).alias("slot"))
              .agg(F.min_by("page_id", order).alias("page_id")))
    wrappers = saved(pages.select("page_id", "html").join(saved(chosen.drop("slot"), "samples"), "page_id")
                     .groupBy("of_host", "of_template").agg(F.sort_array(F.collect_list("html")).alias("samples"))
                     .mapInArrow(_wrappers, "of_host string, of_template long, path array<string>, names array<string>, fixed array<string>"),
                     "articles")
    return (rows.join(wrappers, (rows.host == wrappers.of_host) & (rows.template == wrappers.of_template), "left")
            .select("page_id", "url", "html", "host", "template", "path", "names", "fixed")
            .mapInArrow(_texts, "page_id long, url string, text string"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
