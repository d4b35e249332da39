"""Main-text extraction from web pages, using templates inferred per host.

Tokens that a template emits together have the same count in every page of a host. Tokens with the
same occurrence vector therefore form an equivalence class, and the frequent classes that are
consistently ordered and properly nested make up the template (Arasu and Garcia-Molina, 2003). The
text in its slots is data. The article is the template element that holds most of a host's data.

A host's pages are never collected into one task: occurrence vectors are compared by an aggregate
hash, and classes are validated page by page.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import Columns, map_batches
from cartilha.llm.documents import long_column, text_column
from cartilha.llm.markup import (
    CONTAINER_START,
    CONTAINER_TAGS,
    END,
    PROSE_TAGS,
    TEXT,
    Element,
    ParsedPage,
    get_token_kind,
)
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

# Minimum fraction of a host's pages that must contain a tag or text token for it to be part of the
# template. This caps a template at ten times the token count of an average page.
MIN_TAG_SUPPORT = 0.1
MIN_TEXT_SUPPORT = 0.5
MIN_PAGES = 2
# Inside an article element, fewer pages than this may share a line by chance.
MIN_PAGES_IN_ARTICLE = 5
# Fraction of its parent's data that a child needs to be selected, and of its page's for an article.
DOMINANT_SHARE = 2 / 3
ARTICLE_SHARE = 0.2
SECTION_TEXT_TAGS = PROSE_TAGS - {"h1"} | {"li", "dd"}

PLACEMENT_SCHEMA = "host string, class long, tokens array<long>, data array<long>, slot long, sound boolean"


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` (one block per line) and ``n_chars``.

    Templates are inferred from the pages unless provided. Slots marked up as menus, ads, comments
    or similar boilerplate are excluded, because their text varies just as article text does.

    Returns one row per input row; ids may be null or duplicated. Null or empty HTML yields empty
    text, and malformed HTML is parsed on a best-effort basis. A page with no host, or the only page
    of its host, has an empty template and is extracted using only its own data.
    """
    templates = materialize(infer_templates(pages)) if templates is None else templates
    pages_with_host = pages.select(
        long_column("page_id"), text_column("url"), _extract_host(), text_column("html")
    )

    def extract_batch(columns: Columns) -> Columns:
        pairs = zip(columns["html"], _iter_host_token_maps(columns, "template"))
        texts = [
            _extract_main_text(ParsedPage(html.as_py() or ""), template)
            for html, template in pairs
        ]
        return {**columns, "text": texts, "n_chars": list(map(len, texts))}

    schema = "page_id long, url string, text string, n_chars long"
    return map_batches(
        look_up(pages_with_host, templates, ["host"]), extract_batch, schema
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``template``: the tokens of its valid equivalence classes.

    Each token has a ``class``, a ``position`` in that class, and the ``slot`` the class nests in,
    identified by the preceding token of the enclosing class. ``pages`` is the number of pages that
    contain it, and ``data`` is the mean size of the data in its element. Duplicate pages count once.
    """
    pages_with_host = pages.select(_extract_host(), text_column("html")).dropna()
    schema = "host string, tokens array<long>, sizes array<long>, counts array<int>"
    outlines = materialize(
        map_batches(pages_with_host, _build_page_outlines, schema).distinct()
    )
    classes = materialize(_find_equivalence_classes(outlines))
    candidates = look_up(outlines.drop("counts"), classes, ["host"], "inner")

    def is_constant(column_name: str) -> Column:
        return F.min(column_name) == F.max(column_name)

    aggregations = alias_columns(
        position=F.min("position"),
        slot=F.min("slot"),
        pages=F.count("*"),
        data=F.avg("data"),
        valid=F.bool_and("sound") & is_constant("position") & is_constant("slot"),
    )
    token_stats = (
        map_batches(candidates, _compute_placements, PLACEMENT_SCHEMA)
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .withColumn("data", F.get("data", "position"))
        .groupBy("host", "class", "token")
        .agg(*aggregations)
    )
    entry = F.struct("token", "class", "position", "slot", "pages", "data")
    return (
        token_stats.groupBy("host", "class")
        .agg(*alias_columns(valid=F.bool_and("valid"), entries=F.collect_list(entry)))
        .filter("valid")
        .groupBy("host")
        .agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("template"))
    )


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
    host = F.regexp_extract(F.lower(text_column("url")), authority_pattern, 1)
    return F.nullif(host, F.lit("")).alias("host")


def _build_page_outlines(columns: Columns) -> Columns:
    """Return each page's tokens and sizes, with each token's count at its first occurrence."""
    outlines = {"host": columns["host"], "tokens": [], "sizes": [], "counts": []}
    for page in (ParsedPage(html.as_py()) for html in columns["html"]):
        counts = Counter(page.tokens)
        outlines["tokens"].append(page.tokens)
        outlines["sizes"].append(page.sizes)
        outlines["counts"].append([counts.pop(token, 0) for token in page.tokens])
    return outlines


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return each host's frequent equivalence classes as ``candidates``, one entry per token.

    Classes with no tag token are dropped: they are copied passages rather than template output.
    """
    page_hash = F.xxhash64("tokens", "sizes").alias("page")
    occurrences = (
        outlines.select("*", page_hash)
        .select(
            "host",
            "page",
            F.inline(F.arrays_zip("tokens", "counts")).alias("token", "count"),
        )
        .filter("count > 0")
    )
    vector_hash = F.bit_xor(F.xxhash64("page", "count")).alias("class")
    token_stats = occurrences.groupBy("host", "token").agg(
        vector_hash, F.count("*").alias("pages")
    )
    host_counts = materialize(
        outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    is_tag = F.col("token").bitwiseAND(3) != TEXT
    min_support = F.when(is_tag, MIN_TAG_SUPPORT).otherwise(MIN_TEXT_SUPPORT)
    entries = F.collect_list(F.struct("token", "class", "pages"))
    return (
        look_up(
            token_stats.filter(F.col("pages") >= MIN_PAGES),
            host_counts,
            ["host"],
            "inner",
        )
        .filter(F.col("pages") >= min_support * F.col("host_pages"))
        .groupBy("host", "class")
        .agg(*alias_columns(tagged=F.bool_or(is_tag), entries=entries))
        .filter("tagged")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("entries")).alias("candidates"))
    )


def _iter_host_token_maps(
    columns: Columns, column_name: str
) -> Iterator[dict[int, dict]]:
    """Yield each row's entries keyed by token. Rows of a host share them, so the map is cached."""
    cache = {}
    for host, entries in zip(columns["host"].to_pylist(), columns[column_name]):
        if host not in cache:
            cache[host] = {entry["token"]: entry for entry in entries.as_py() or []}
        yield cache[host]


def _compute_placements(columns: Columns) -> Columns:
    """Compute the token order, data sizes and parent slot for each page and class."""
    rows = []
    outlines = (columns[name].to_pylist() for name in ("host", "tokens", "sizes"))
    for host, tokens, sizes, candidates in zip(
        *outlines, _iter_host_token_maps(columns, "candidates")
    ):
        data_sizes, sequences = defaultdict(int), defaultdict(list)
        for token, size in zip(
            tokens, _compute_variable_text_sizes(tokens, sizes, candidates)
        ):
            if token in candidates:
                data_sizes[token] += size
                sequences[candidates[token]["class"]].append(token)
        token_orders = {
            class_id: list(dict.fromkeys(sequence))
            for class_id, sequence in sequences.items()
        }
        consistent_orders = {
            class_id: order
            for class_id, order in token_orders.items()
            if sequences[class_id] == order * (len(sequences[class_id]) // len(order))
        }
        slots = _assign_parent_slots(
            [candidates[token] for token in tokens if token in candidates],
            consistent_orders,
        )
        for class_id, order in token_orders.items():
            sizes = [data_sizes[token] for token in order]
            rows.append(
                (
                    host,
                    class_id,
                    order,
                    sizes,
                    slots.get(class_id),
                    slots.get(class_id) is not None,
                )
            )
    column_names = ("host", "class", "tokens", "data", "slot", "sound")
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def _assign_parent_slots(
    entries: list[dict], token_orders: dict[int, list[int]]
) -> dict[int, int | None]:
    """Map each ordered class to its parent slot: 0 at the top level, None if it has several.

    If two classes overlap without nesting, the one that occurs on fewer pages is dropped.
    """
    slots, stack = {}, []
    for entry in (entry for entry in entries if entry["class"] in token_orders):
        class_id, token = entry["class"], entry["token"]
        if token == token_orders[class_id][0]:
            slot = stack[-1]["token"] if stack else 0
            slots[class_id] = slot if slots.get(class_id, slot) == slot else None
        elif (inner_entry := stack.pop())["class"] != class_id:
            rarer_class = min(inner_entry, entry, key=lambda x: x["pages"])["class"]
            return _assign_parent_slots(
                entries,
                {
                    key: order
                    for key, order in token_orders.items()
                    if key != rarer_class
                },
            )
        if token != token_orders[class_id][-1]:
            stack.append(entry)
    return slots


def _compute_variable_text_sizes(
    tokens: list[int], sizes: list[int], template_tokens: Container[int]
) -> list[int]:
    """Return the size of each element's non-template text, at the index of its start token.

    Repeated containers are records, such as comments or teasers, so only the largest is counted.
    """
    data_sizes, stack = [0] * len(tokens), []
    for i, token in enumerate(tokens):
        kind = get_token_kind(token)
        if kind == TEXT:
            data_sizes[stack[-1][0]] += 0 if token in template_tokens else sizes[i]
        elif kind != END:
            stack.append((i, {}))
        else:
            start, record_sizes = stack.pop()
            data_sizes[start] += sum(record_sizes.values())
            if stack and get_token_kind(tokens[start]) == CONTAINER_START:
                stack[-1][1][token] = max(stack[-1][1].get(token, 0), data_sizes[start])
            elif stack:
                data_sizes[stack[-1][0]] += data_sizes[start]
    return data_sizes


def _extract_main_text(page: ParsedPage, template: dict[int, dict]) -> str:
    page_data_sizes = _compute_variable_text_sizes(page.tokens, page.sizes, template)
    counts = Counter(page.tokens)

    def get_data_size(element: Element) -> float:
        """Return the element's mean data size for the host, falling back to this page's value."""
        token = page.tokens[element.start]
        use_host_mean = token in template and counts[token] == 1
        return (
            template[token]["data"] if use_host_mean else page_data_sizes[element.start]
        )

    region = _find_article_element(page, get_data_size)
    if template and not get_data_size(region):
        # Every page of the host has the same article, so it was misclassified as template text.
        return _extract_main_text(page, {})
    min_pages = MIN_PAGES_IN_ARTICLE if region.tag == "article" else MIN_PAGES

    def is_data(token_index: int, element: Element) -> bool:
        text_entry, element_entry = (
            template.get(page.tokens[i]) for i in (token_index, element.start)
        )
        if element.furniture or (text_entry and text_entry["pages"] >= min_pages):
            return False
        if element_entry and element_entry["pages"] >= min_pages:
            return element_entry["data"] > 0 or element.tag in PROSE_TAGS
        return (
            page.sizes[token_index] > 0
            or element.tag in PROSE_TAGS
            or region.tag == "article"
        )

    blocks = [block for block in page.texts if is_data(block.at, block.element)]
    article_blocks = [block for block in blocks if region.start < block.at < region.end]
    titles = [
        block for block in blocks if block.element.tag == "h1" and block.at < region.end
    ]
    if titles and titles[-1].at < region.start:
        article_blocks.insert(0, titles[-1])
    return "\n".join(block.text for block in article_blocks)


def _find_article_element(
    page: ParsedPage, get_data_size: Callable[[Element], float]
) -> Element:
    """Return an ``<article>`` with enough of the data, or else the innermost element with most of it.

    For an article split into sections, return the element that contains them all.
    """
    region = page.elements[0]
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and not element.furniture
    ]
    if articles and get_data_size(
        largest := max(articles, key=get_data_size)
    ) >= ARTICLE_SHARE * get_data_size(region):
        return largest
    while containers := [
        child for child in region.children if child.tag in CONTAINER_TAGS
    ]:
        largest = max(containers, key=get_data_size)
        has_prose = any(
            child.tag == "p" and get_data_size(child) for child in region.children
        )
        if (has_prose and region.tag != "body") or get_data_size(
            largest
        ) <= DOMINANT_SHARE * get_data_size(region):
            break
        if _has_sibling_sections(largest, get_data_size):
            break
        region = largest
    return region


def _has_sibling_sections(
    element: Element, get_data_size: Callable[[Element], float]
) -> bool:
    """Return whether prose continues in a sibling of the same kind, or in any under a shared title."""

    def has_data_in_tags(root: Element, tags: Container[str]) -> bool:
        stack = [root]
        while stack:
            if (node := stack.pop()).tag in tags and get_data_size(node):
                return True
            stack += node.children
        return False

    siblings = [
        node
        for node in element.parent.children
        if node is not element and get_data_size(node)
    ]
    prose_siblings = [
        node for node in siblings if has_data_in_tags(node, SECTION_TEXT_TAGS)
    ]
    if any(
        node.path == element.path or node.tag == element.tag == "section"
        for node in prose_siblings
    ):
        return True
    return (
        bool(prose_siblings)
        and any(has_data_in_tags(node, {"h1"}) for node in siblings)
        and not has_data_in_tags(element, {"h1"})
    )
