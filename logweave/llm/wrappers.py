"""Main text of web pages by wrapper induction.

The pages of a host come from a template. Their element trees are aligned by simple tree matching into one
wrapper per host, which counts on how many pages each node occurs and whether its text stays the same.
Nodes with constant text belong to the template, inside an article element too; what varies is content. On
hosts that mark their articles, text outside counts only where enough pages show that it varies. Elements whose name or class gives away their role (menus, adverts,
comments) are never content.

Every page takes part. A task merges its pages into small wrappers, which merge again by host in two steps,
so a host with a third of all pages never meets one task as a whole.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import broadcast_if_stored_small, store

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
NEVER = set("head script style noscript template iframe svg nav aside footer form button select textarea dialog menu object".split())
ARTICLE = {"article", "main"}
ROLE = re.compile(r"(?:^|[-_ ])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|menu|nav\w*|breadcrumbs?|sidebar|"
                  r"widget|footer|header|masthead|comments?|disqus|repl(?:y|ies)|share|sharing|social|related|newsletter|subscribe|popup|modal)(?=$|[-_ ])", re.I)
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)|"
                   r"<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|$)|<[!?][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names that tell of a layout or head the text itself, though they hold a role word.
NO_ROLE = re.compile(r"(?<![\w-])(?:(?:with|without|no|has)[-_][\w-]+|(?:entry|post|article|story|content)[-_]+(?:header|banner))(?![\w-])", re.I)
# Start tags that end an open element without its own end tag: which elements, and where the search for them stops.
_BLOCKS = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
ENDS = {
    **dict.fromkeys(_BLOCKS, ({"p"}, _BLOCKS - {"p"} | {"li", "dd", "td", "th", "button"})),
    "li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select", "datalist"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}), **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
}
MAX_DEPTH = 150  # text of elements nested deeper belongs to their ancestor at this depth
MAX_NODES = 5000
LEAST_PAGES = 5
CONSTANT = 0.6


def holds_article(page: str, tag: str, at: int) -> bool:
    """Whether the element of this tag whose content starts at `at` has an article element or the page's title in it."""
    depth = 1
    for found in re.compile(rf"<(?:(/?){re.escape(tag)}|(article|main|h1))(?=[\s/>])", re.I).finditer(page, at):
        if found[2]:
            return True
        depth += -1 if found[1] else 1
        if not depth:
            return False
    return False


def names_role(page: str, tag: str, names: str, at: int, in_article: bool) -> bool:
    """Whether its names make an element something else than content. What holds or heads an article never is."""
    if not names or tag in ARTICLE or tag in ("html", "body") or not (role := ROLE.search(NO_ROLE.sub("", names))):
        return False
    return not (in_article and role[0].strip("-_ ").lower() == "header") and not holds_article(page, tag, at)


def walk(page: str):
    """(event, value) pairs: open with (signature, tag, excluded), close, text (decoded), break.

    Elements end where HTML lets them end: a list item at the next one, a paragraph at the next block. A quote
    opens a value only after an equals sign, and a tag cut off by the end of the page is none.
    """
    stack, held = [], Counter()
    for token in TOKEN.finditer(page):
        if token["text"] is not None:
            yield "text", entities.unescape(token["text"])
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag in VOID:
                if tag in ("br", "hr"):
                    yield "break", None
            elif token["end"]:
                while held[tag]:
                    held[stack[-1]] -= 1
                    yield "close", stack[-1]
                    if stack.pop() == tag:
                        break
            else:
                ended, beyond = ENDS.get(tag, ((), ()))
                if any(held[t] for t in ended):
                    above = next((n for n, t in enumerate(reversed(stack), 1) if t in ended or t in beyond), 0)
                    for _ in range(above if above and stack[-above] in ended else 0):
                        held[stack[-1]] -= 1
                        yield "close", stack.pop()
                names = " ".join("".join(x) for x in NAMES.findall(token["attrs"])) if token["attrs"] else ""
                in_article = any(held[t] for t in ARTICLE)
                excluded = (tag in NEVER and not (tag == "form" and holds_article(page, tag, token.end()))) or (tag == "header" and not in_article) or names_role(page, tag, names, token.end(), in_article)
                stack.append(tag)
                held[tag] += 1
                yield "open", (f"{tag}.{re.sub('[0-9]+', '0', names)}" if names else tag, tag, excluded)
    while stack:
        yield "close", stack.pop()


def page_tree(page: str) -> list:
    """Wrapper of one page: [signature, pages, text hash, pages with that text, children].

    Inline elements belong to their block, excluded ones are left out, equal neighbours count as one.
    """
    root = ["", 1, [], 1, []]
    path, skipped, hidden = [root], 0, []
    for event, value in walk(page):
        if event == "open":
            signature, tag, excluded = value
            hidden.append(tag in INLINE or bool(skipped) or excluded or len(path) > MAX_DEPTH)
            skipped += bool(skipped) or excluded
            if not hidden[-1]:
                siblings = path[-1][4]
                if not (siblings and siblings[-1][0] == signature):
                    siblings.append([signature, 1, [], 1, []])
                path.append(siblings[-1])
        elif event == "close":
            skipped -= bool(skipped)
            if not hidden.pop():
                path.pop()
        elif event == "text" and not skipped and value.strip():
            path[-1][2].append(value.strip())
    return _hashed(root)


def _hashed(node: list) -> list:
    node[2] = hash_text(" ".join(node[2])) if node[2] else 0
    for child in node[4]:
        _hashed(child)
    return node


def hash_text(text: str) -> int:
    import zlib

    return zlib.crc32(text.encode("utf-8", "surrogatepass")) + 1


def match_trees(a: list[list], b: list[list]) -> list[tuple[int, int]]:
    """Simple tree matching of two child lists: the aligned index pairs, in order, that match most nodes."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score = 1 + len(match_trees(x[4], y[4])) if x[0] == y[0] else 0
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + score if score else 0)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def merge(a: list, b: list) -> list:
    """Merge wrapper b into a. The text kept with a node is its majority text, with its surplus of pages."""
    if a[2] == b[2]:
        a[3] += b[3]
    elif b[3] > a[3]:
        a[2], a[3] = b[2], b[3] - a[3]
    else:
        a[3] -= b[3]
    a[1] += b[1]
    matched, merged, at = dict((j, i) for i, j in match_trees(a[4], b[4])), [], 0
    for j, child in enumerate(b[4]):
        if j in matched:
            merged += a[4][at:matched[j]] + [merge(a[4][matched[j]], child)]
            at = matched[j] + 1
        else:
            merged.append(child)
    a[4] = merged + a[4][at:]
    return a


def _pruned(wrapper: list) -> list:
    """Drop nodes of single pages from a wrapper that has grown too large; they cannot be template."""
    def count(node):
        return 1 + sum(map(count, node[4]))

    def prune(node):
        node[4] = [prune(c) for c in node[4] if c[1] > 1]
        return node

    return prune(wrapper) if count(wrapper) > MAX_NODES else wrapper


def template_rules(wrapper: list) -> dict:
    """{"constant": paths of template nodes, "varying": paths whose text most pages have and change,
    "article": whether the host marks its articles}."""
    constant, varying, common, articles = set(), set(), set(), 0

    def visit(node, path):
        nonlocal articles
        here = f"{path}/{node[0]}"
        if node[0].split(".")[0] in ARTICLE:
            articles = max(articles, node[1])
        elif node[2]:
            often = node[1] >= LEAST_PAGES and 2 * node[1] >= wrapper[1]
            (constant if often and node[3] >= CONSTANT * node[1] else varying).add(here)
            if often:
                common.add(here)
        for child in node[4]:
            visit(child, here)

    visit(wrapper, "")
    return {"constant": sorted(constant - varying), "varying": sorted(common & varying), "article": 2 * articles >= wrapper[1]}


def main_text(page: str | None, rules: dict) -> str:
    """Blocks of content in page order."""
    blocks, block, path, hidden, skipped, articles = [], [], [(0, "/")], [], 0, 0
    constant, varying = set(rules["constant"]), set(rules["varying"])
    has_article = rules["article"] and re.search(r"<(?:article|main)\b", page or "", re.I)
    for event, value in walk(page or ""):
        if event == "text":
            if not skipped and path[-1][1] not in constant and (articles or not has_article or path[-1][1] in varying):
                block.append(value)
            continue
        if event == "open":
            signature, tag, excluded = value
            hidden.append((bool(skipped) or excluded, tag))
            skipped += hidden[-1][0]
            articles += tag in ARTICLE
            depth, here = path[-1]
            path.append(path[-1] if tag in INLINE or hidden[-1][0] or depth == MAX_DEPTH else (depth + 1, f"{here}/{signature}"))
        elif event == "close":
            was_skipped, tag = hidden.pop()
            skipped -= was_skipped
            articles -= tag in ARTICLE
            path.pop()
        if event == "break" or tag not in INLINE:
            blocks.append("".join(block))
            block = []
    return " ".join(x for x in (" ".join(b.split()) for b in [*blocks, "".join(block)]) if x)


def induce(pages: DataFrame) -> DataFrame:
    """(host, rules): the template rules of every host, from all its pages (host, html)."""
    def local(frames):
        wrappers = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                tree = page_tree(page or "")
                wrappers[host] = _pruned(merge(wrappers[host], tree)) if host in wrappers else tree
            if len(wrappers) > 2000:
                yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]})
                wrappers = {}
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    def merged(rows):
        wrapper = None
        for text in rows["wrapper"].sort_values():
            wrapper = json.loads(text) if wrapper is None else _pruned(merge(wrapper, json.loads(text)))
        return wrapper

    def merge_part(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(merged(rows))]})

    def merge_host(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "rules": [json.dumps(template_rules(merged(rows)))]})

    parts = pages.select("host", "html").mapInPandas(local, "host string, wrapper string")
    return (parts.groupBy("host", F.expr("pmod(xxhash64(wrapper), 64)")).applyInPandas(merge_part, "host string, wrapper string")
            .groupBy("host").applyInPandas(merge_host, "host string, rules string"))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add `text`, the main text of each page; NULL and empty pages have none. URLs without a host share one."""
    def texts(frames):
        known = defaultdict(lambda: {"constant": [], "varying": [], "article": True})
        for frame in frames:
            for rules in set(frame["rules"].dropna()) - known.keys():
                known[rules] = json.loads(rules)
            yield frame.drop(columns=["host", "rules"]).assign(
                text=[main_text(page, known[rules]) for page, rules in zip(frame[html_col], frame["rules"])]).drop(columns=html_col)

    hosted = pages.withColumn("host", F.expr(f"lower(coalesce(regexp_extract(`{url_col}`, '^[a-zA-Z]+://([^/?#]*)', 1), ''))"))
    rules = store(induce(hosted.withColumnRenamed(html_col, "html")), "wrapper-rules")
    kept = [f for f in pages.schema if f.name != html_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", text string"
    return hosted.join(broadcast_if_stored_small(rules), "host", "left").select(*pages.columns, "host", "rules").mapInPandas(texts, schema)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.expr("cast(char_length(text) AS bigint)").alias("n_chars"))
