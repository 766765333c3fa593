"""Extract the main text of web pages with templates deduced per host.

A page is a row of tokens: the containers it opens, and its texts with the slot,
the path of containers, that they stand in.  Tokens that occur equally often on
every page of a host form an equivalence class.  A class is valid if its tokens
keep one order on all pages and do not interleave with a larger class; the valid
classes that half of the host's pages have, nested in each other, are its template.
What else stands in the slots is the pages' own text.  Pages with the same text
count once, so that copies are no template.

Slots in menus, headers, footers, sidebars, notices, adverts, forms and comments
are left out, as told by their elements and names; if the page has an article, only
slots within it count.  What encloses the longest text of the article is never left
out for its name.  A page whose whole text is in the template keeps it.  Null and
empty pages have no text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, defaultdict
from hashlib import blake2b
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercube.session import new_work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-z][a-z0-9-]*)([^>]*)>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that enclose parts of a page; only these nest in the template.
CONTAINERS = frozenset(
    "html head body main article section aside nav header footer form div table ul ol dl dialog figure".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that leave an unclosed head open.
HEAD_PARTS = frozenset("head title meta link base style script noscript template".split())
ASIDE = frozenset("head nav header footer aside dialog button".split())
#: Words in a class, id or role that mark a part beside the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer header menu modal nav navbar navigation newsletter notice pagination popup promo related replies search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Last words of names whose first word tells what the part is, as in comment-list.
PLAIN_NAMES = frozenset("area bar bottom box buttons container form items left links list posts right section slot top wrap wrapper".split())
#: The share of a host's pages, and the number of pages, that a class of the template needs.
MOST, LEAST_PAGES = 0.5, 2


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Each block of text with its slot: the path of enclosing containers."""
    path: list[str] = []
    pieces: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield "/".join(path), text

    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        closing = token[2] or token[5]
        if name and not closing and name not in HEAD_PARTS and path and path[-1].split(".")[0] == "head":
            yield from flush()
            path.pop()
        if not name or name in INLINE:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        yield from flush()
        if name not in CONTAINERS:
            continue
        if not closing:
            found = _NAMES.findall(token[4] or token[7] or "")
            path.append(".".join([name, *sorted({w.lower() for x in found for w in re.findall(r"[A-Za-z]+(?:[-_]+[A-Za-z]+)*", "".join(x))})]))
        elif any(x.split(".")[0] == name for x in path):
            while path.pop().split(".")[0] != name:
                pass
    pieces.append(page[at:])
    yield from flush()


def is_marked(part: str) -> bool:
    """Whether a container is a form, or named as a part beside the main text."""
    name, *names = part.split(".")
    words = [re.split("[-_]+", x) for x in names]
    return name == "form" or any(
        x[-1] in ASIDE_NAMES or x[0] in ASIDE_NAMES and x[-1] in PLAIN_NAMES for x in words)


def is_beside(names: list[str]) -> bool:
    """Whether elements put a slot beside the main text.  An article's own header
    has its headline."""
    return any(name in ASIDE and not (name == "header" and "article" in names[:i]) for i, name in enumerate(names))


def article_path(found: Iterable[tuple[str, str]]) -> list[str]:
    """The containers down to the longest text of the page's article, or else of
    its main part or the page.  Each marked container around a text makes it count
    for a tenth."""
    lengths: Counter[str] = Counter()
    for slot, text in found:
        lengths[slot] += len(text)
    weights: dict[str, tuple[float, list[str]]] = {}
    for slot, length in lengths.items():
        path = slot.split("/")
        names = [part.split(".")[0] for part in path]
        if not is_beside(names):
            kind = next((name for name in ("article", "main") if name in names), "")
            weights[kind] = max(weights.get(kind, (0.0, path)), (length / 10 ** sum(map(is_marked, path)), path))
    return next((weights[kind][1] for kind in ("article", "main", "") if kind in weights), [])


def is_aside(slot: str, article: list[str]) -> bool:
    """Whether a slot is beside the main text; ``article`` is the page's ``article_path``."""
    path = slot.split("/")
    shared = next((i for i, (x, y) in enumerate(zip(path, article)) if x != y), min(len(path), len(article)))
    return is_beside([part.split(".")[0] for part in path]) or any(map(is_marked, path[shared:]))


def in_article(slot: str) -> bool:
    return any(part.split(".")[0] in ("article", "main") for part in slot.split("/"))


def token(slot: str, text: str = "") -> int:
    """A container, or a text in a slot, as a number."""
    return int.from_bytes(blake2b(f"{slot}\n{text}".encode(), digest_size=8).digest(), "little", signed=True)


def page_tokens(found: list[tuple[str, str]]) -> list[int]:
    """The containers that a page opens and its texts outside the article, in order."""
    tokens: list[int] = []
    before: list[str] = []
    for slot, text in found:
        path = slot.split("/")
        same = next((i for i, (x, y) in enumerate(zip(path, before)) if x != y), min(len(path), len(before)))
        tokens += [token("/".join(path[: i + 1])) for i in range(same, len(path))]
        if not in_article(slot):
            tokens.append(token(slot, text))
        before = path
    return tokens


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(blocks(page or "")) for page in batch.column("html").to_pylist()]
        pages = [token("", "\n".join(text for _, text in page)) for page in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(pages, pa.int64()), pa.array(map(page_tokens, found), pa.list_(pa.int64()))],
            ["host", "page", "tokens"])


def class_orders(tokens: list[int], classes: dict[int, int]) -> dict[int, int | None]:
    """The order of each class's tokens on a page, as a number; None if the order
    changes, or if the class interleaves with a larger one."""
    places: dict[int, list[int]] = defaultdict(list)
    for i, x in enumerate(tokens):
        if x in classes:
            places[classes[x]].append(i)
    orders: dict[int, int | None] = {}
    rounds: dict[int, list[tuple[int, int]]] = {}
    sizes = {name: len({tokens[i] for i in at}) for name, at in places.items()}
    for name in sorted(places, key=lambda x: (-sizes[x], x)):
        at, size = places[name], sizes[name]
        names = [tokens[i] for i in at]
        spans = [(at[i], at[min(i + size, len(at)) - 1]) for i in range(0, len(at), size)]
        apart = lambda spans, at: all(bisect(at, start) == bisect(at, end) for start, end in spans)
        if all(x == names[i % size] for i, x in enumerate(names)) and all(
            apart(spans, places[other]) or apart(rounds[other], at) for other in rounds
        ):
            orders[name], rounds[name] = token("", str(names[:size])), spans
        else:
            orders[name] = None
    return orders


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (host, name, order)
            for host, tokens, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "tokens", "classes")))
            for name, order in class_orders(tokens, {x["token"]: x["class"] for x in classes}).items()
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
            ["host", "class", "order"])


def templates(pages: DataFrame, folder: str) -> DataFrame:
    """host and template, the tokens of its valid classes; ``pages`` has host and
    html, and ``folder`` takes the steps."""
    spark = pages.sparkSession
    pages.mapInArrow(_tokens, "host string, page long, tokens array<bigint>").dropDuplicates(["host", "page"]).write.parquet(
        f"{folder}/tokens")
    found = spark.read.parquet(f"{folder}/tokens")
    # Equal fingerprints of (page, occurrences) are equal occurrence vectors.
    counts = found.select("host", "page", F.explode("tokens").alias("token")).groupBy("host", "page", "token").count().groupBy(
        "host", "token").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "count")).alias("class"))
    sizes = found.groupBy("host").agg(F.count("*").alias("of"))
    counts.join(sizes, "host").where((F.col("pages") >= MOST * F.col("of")) & (F.col("pages") >= LEAST_PAGES)).select(
        "host", "class", "token").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    by_host = classes.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("classes"))
    valid = found.join(by_host, "host").select("host", "tokens", "classes").mapInArrow(
        _orders, "host string, class long, order long").groupBy("host", "class").agg(
        (F.count("*") == F.count("order")).alias("kept"), F.min("order").alias("least"), F.max("order").alias("most"),
    ).where("kept and least = most")
    return classes.join(valid, ["host", "class"], "left_semi").groupBy("host").agg(F.collect_list("token").alias("template"))


def main_text(page: str, template: set[int]) -> str:
    """The text of the slots that hold the page's own main text."""
    found = list(blocks(page))
    article = article_path(found)
    own = [(slot, text) for slot, text in found if not is_aside(slot, article)]
    own = [x for x in own if in_article(x[0])] or [x for x in own if token(*x) not in template] or own
    return "\n\n".join(text for _, text in own)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page or "", set(template or ()))
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (blocks parted by empty lines) and n_chars of every page."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "templates")
    hosted = pages.select(
        "page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z]+:)?//([^/?#]*)", 1)).alias("host"))
    templates(hosted.select("host", "html"), folder).write.parquet(f"{folder}/templates")
    found = hosted.join(spark.read.parquet(f"{folder}/templates"), "host", "left")
    texts = found.select("page_id", "url", "html", "template").mapInArrow(
        _extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
