"""Extract the main text of web pages using per-host wrapper induction."""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from gaugeworks.llm.batches import (
    BATCH_BYTES,
    Columns,
    iter_rows,
    map_batches,
    with_batch_columns,
)
from gaugeworks.llm.columns import unique_column_name, to_utf8_bytes
from gaugeworks.llm.markup import HEADING_TAGS, TextBlock, tokenize
from gaugeworks.llm.wrappers import (
    SlotStats,
    Term,
    count_unordered_terms,
    from_json,
    generalise,
    build_page_expression,
    pattern,
    iter_slots_with_path_hash,
    to_json,
    walk,
    replace_slots,
)
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import materialize

# A host's forms (distinct page structures) are merged in this many salt buckets, then across them.
HOST_SALT_BUCKETS = 64
# If a host's merged wrapper would exceed this many terms, it gets one wrapper per form instead.
# This bounds memory by page size while still using every page.
MAX_WRAPPER_TERMS = 1000
# Text is treated as part of the template once it is identical across this many pages.
MIN_TEMPLATE_PAGES = 3

_MIN_TEXT_SHARE = 0.2
_HEADING_LIKE_TAGS = HEADING_TAGS | {"th"}
_PROSE_TAGS = _HEADING_LIKE_TAGS | {"#text", "p", "pre", "blockquote"}
_LAYOUT_TAGS = frozenset("aside footer header nav".split())


def learn_wrappers(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Learn wrappers from all pages as ``host``, ``form``, ``wrapper`` and a readable ``pattern``.

    Each host has one row with a null ``form``. If its forms are too varied for one wrapper, it also
    has one row per form, with slot statistics aggregated by path across all of the host's pages.
    The null-form row then holds the most common form's wrapper, as a fallback for unseen forms.

    Pages are never shuffled: each task first reduces its pages to their distinct forms. Pages whose
    URL is null or has no host are ignored.
    """
    host_pages = pages.select(
        _extract_host(url).alias("host"), to_utf8_bytes(html).alias("html")
    ).filter("host != ''")
    schema = "host string, form long, wrapper string"
    forms = materialize(map_batches(host_pages, _distinct_forms, schema))
    partial_wrappers = _merge_forms(forms, col("form") % HOST_SALT_BUCKETS)
    host_wrappers = materialize(_merge_forms(partial_wrappers, lit(None)))
    unmerged_hosts = host_wrappers.filter("wrapper IS NULL").select("host")
    if unmerged_hosts.isEmpty():
        return host_wrappers
    form_wrappers = _build_form_wrappers(
        balanced_join(forms, unmerged_hosts, ["host"], "left_semi")
    )
    return host_wrappers.filter("wrapper IS NOT NULL").unionByName(form_wrappers)


def extract_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in order and joined by single spaces.

    Each page is aligned with the wrapper for its form; ``wrappers`` defaults to the output of
    :func:`learn_wrappers`. The article is the subtree whose slots hold most of the variable,
    non-link text. Constant text and boilerplate (menus, ads, comments and so on) are excluded.

    Pages are parsed in full, even if long or malformed. A null or empty page yields an empty
    string, and a page without a wrapper is processed on its own. Ties go to the first candidate.
    Duplicate rows are kept, and copies of a page do not turn its article into template text.
    """
    resolved_wrappers = (
        learn_wrappers(pages, url=url, html=html)
        if wrappers is None
        else materialize(wrappers)
    )
    wrapper_col = unique_column_name(pages, "_wrapper")
    joined = _join_wrappers(pages, resolved_wrappers, wrapper_col, url, html)
    extracted = with_batch_columns(
        joined,
        _extract_text_batch,
        "text string",
        to_utf8_bytes(html),
        col(wrapper_col),
    )
    return extracted.drop(wrapper_col)


def extract_main_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    tokens = list(tokenize(html))
    page = build_page_expression(tokens, numbered=True)
    matched = _prune_empty_terms(generalise(wrapper, page) if wrapper else page)
    if not matched:
        return ""
    # If no slot varies, the wrapper was learned from copies of a single page, so ignore it.
    if all(map(_is_template, _collect_slots(matched))):
        matched = page
    slots = _get_content_slots(_find_article(_remove_boilerplate(matched)))
    blocks = [token.text for token in tokens if isinstance(token, TextBlock)]
    return " ".join(
        blocks[index]
        for index in sorted(index for slot in slots for index in slot.blocks)
    )


def _extract_host(url: str) -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(col(url).cast("string"), host_pattern, 1))


def _join_wrappers(
    pages: DataFrame, wrappers: DataFrame, output_col: str, url: str, html: str
) -> DataFrame:
    """Add each page's form-level wrapper as ``output_col``, falling back to its host's wrapper."""
    host_col, form_col, has_forms_col, wrapper_col = (
        unique_column_name(pages, n) for n in ("_host", "_form", "_varied", "_own")
    )
    wrappers = wrappers.select("host", "form", "wrapper").toDF(
        host_col, form_col, wrapper_col
    )
    host_wrappers = wrappers.groupBy(host_col).agg(
        F.max(when(isnull(form_col), col(wrapper_col))).alias(output_col),
        (count(form_col) > 0).alias(has_forms_col),
    )
    joined = balanced_join(
        pages.withColumn(host_col, _extract_host(url)),
        host_wrappers,
        [host_col],
        "left",
    )
    form_wrappers = wrappers.filter(isnotnull(form_col))
    if not form_wrappers.isEmpty():
        joined = with_batch_columns(
            joined,
            lambda html_batch: {form_col: _compute_form_ids(html_batch)},
            f"{form_col} long",
            when(col(has_forms_col), to_utf8_bytes(html)),
        )
        joined = balanced_join(joined, form_wrappers, [host_col, form_col], "left")
        joined = joined.withColumn(output_col, coalesce(wrapper_col, output_col))
    return joined.drop(host_col, form_col, has_forms_col, wrapper_col)


def _compute_form_ids(pages: pa.Array) -> list[int | None]:
    return [
        None if html is None else _hash_pattern(pattern(_parse_page(html)))
        for html in pages.to_pylist()
    ]


def _parse_page(html: bytes) -> Term:
    return build_page_expression(tokenize(html.decode(errors="replace")))


def _hash_pattern(page_pattern: str) -> int:
    return xxh64_intdigest(page_pattern.encode()) >> 1


def _distinct_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    forms: dict[tuple[str, int], Term] = {}
    buffered_chars = 0
    for host, html in iter_rows(batches):
        page = _parse_page(html)
        page_pattern = pattern(page)
        if (key := (host, _hash_pattern(page_pattern))) in forms:
            forms[key] = generalise(forms[key], page)
        else:
            forms[key], buffered_chars = page, buffered_chars + len(page_pattern)
        if buffered_chars > BATCH_BYTES:
            yield _build_form_batch(forms)
            forms, buffered_chars = {}, 0
    yield _build_form_batch(forms)


def _build_form_batch(forms: dict[tuple[str, int | None], Term | None]) -> Columns:
    return {
        "host": [host for host, _ in forms],
        "form": [form for _, form in forms],
        "wrapper": [term and to_json(term) for term in forms.values()],
        "pattern": [term and pattern(term) for term in forms.values()],
    }


def _merge_forms(forms: DataFrame, bucket: Column) -> DataFrame:
    """Merge forms by host and ``bucket``, in an order that is independent of partitioning.

    The wrapper is null for groups whose forms cannot be merged into one.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, rows in groupby(iter_rows(batches), lambda row: row[:2]):
            form_terms = (
                reduce(generalise, (row[3] and from_json(row[3]) for row in form_rows))
                for _, form_rows in groupby(rows, lambda row: row[2])
            )
            yield _build_form_batch({key: _build_common_wrapper(form_terms)})

    bucketed_forms = forms.select(
        "host", bucket.cast("long").alias("part"), "form", "wrapper"
    )
    sorted_forms = bucketed_forms.repartition("host", "part").sortWithinPartitions(
        "host", "part", "form"
    )
    schema = "host string, form long, wrapper string, pattern string"
    return map_batches(sorted_forms, merge_partition, schema)


def _build_common_wrapper(forms: Iterator[Term | None]) -> Term | None:
    """Merge all forms into one wrapper, or return None if it would be too large or lose ordering."""
    wrapper = next(forms)
    for form in forms:
        if not (wrapper and form):
            return None
        n_unordered = count_unordered_terms(wrapper) + count_unordered_terms(form)
        wrapper = generalise(wrapper, form)
        if (
            count_unordered_terms(wrapper) > n_unordered
            or len([*walk(wrapper)]) > MAX_WRAPPER_TERMS
        ):
            return None
    return wrapper


def _build_form_wrappers(forms: DataFrame) -> DataFrame:
    """Build one wrapper per form.

    Slot statistics are aggregated by host and path, so no task has to hold an entire host.
    """
    schema = "slots array<struct<place long, pages long, chars long, links long, constant long>>"
    distinct_forms = _merge_forms(forms, col("form"))
    distinct_forms = materialize(
        with_batch_columns(distinct_forms, _extract_slots_batch, schema, col("wrapper"))
    )
    slots = distinct_forms.select(
        "host", "form", posexplode("slots").alias("at", "slot")
    )
    slots = slots.select("host", "form", "at", "slot.*")
    shared_constant = "if(count(constant) = count(*) AND min(constant) = max(constant), min(constant), null)"
    path_stats = slots.groupBy("host", "place").agg(
        expr(f"array(sum(pages), sum(chars), sum(links), {shared_constant}) AS seen")
    )
    form_stats = (
        balanced_join(slots, path_stats, ["host", "place"])
        .groupBy("host", "form")
        .agg(
            expr("sort_array(collect_list(struct(at, seen))).seen AS seen"),
            F.max("pages").alias("pages"),
        )
    )
    forms_with_stats = distinct_forms.withColumnRenamed("wrapper", "alone").join(
        form_stats, ["host", "form"], "left"
    )
    form_wrappers = with_batch_columns(
        forms_with_stats, _fill_slots_batch, "wrapper string", col("alone"), col("seen")
    )
    form_wrappers = materialize(
        form_wrappers.select("host", "form", "wrapper", "pattern", "pages")
    )
    most_common = max_by(struct("wrapper", "pattern"), struct("pages", "form"))
    host_wrappers = (
        form_wrappers.groupBy("host")
        .agg(most_common.alias("row"))
        .select("host", "row.*")
    )
    return form_wrappers.drop("pages").unionByName(
        host_wrappers, allowMissingColumns=True
    )


def _extract_slots_batch(wrappers: pa.Array) -> Columns:
    terms = map(from_json, wrappers.to_pylist())
    return {
        "slots": [
            [
                (path_hash, *slot[:-1])
                for path_hash, slot in iter_slots_with_path_hash(term)
            ]
            for term in terms
        ]
    }


def _fill_slots_batch(wrappers: pa.Array, slots: pa.Array) -> Columns:
    terms = (
        replace_slots(
            from_json(wrapper), (SlotStats(*slot) for slot in slot_stats or ())
        )
        for wrapper, slot_stats in zip(wrappers.to_pylist(), slots.to_pylist())
    )
    return {"wrapper": list(map(to_json, terms))}


def _extract_text_batch(pages: pa.Array, wrappers: pa.Array) -> Columns:
    parse_wrapper = lru_cache(maxsize=64)(from_json)
    pairs = zip(pages.to_pylist(), wrappers.to_pylist())
    texts = (
        extract_main_text(
            html.decode(errors="replace"), wrapper and parse_wrapper(wrapper)
        )
        for html, wrapper in pairs
    )
    return {"text": list(texts)}


def _prune_empty_terms(term: Term) -> Term | None:
    """Remove the subtrees of a matched wrapper that contain no text from the page."""
    if term.slot:
        return term if term.slot.blocks else None
    children = tuple(filter(None, map(_prune_empty_terms, term.children)))
    return (
        Term(term.label, children, None, term.optional, term.repeated)
        if children
        else None
    )


def _collect_slots(term: Term) -> list[SlotStats]:
    return [node.slot for node in walk(term) if node.slot]


def _get_content_slots(article: Term) -> set[SlotStats]:
    """Return the variable slots, plus the heading slots for an ``<article>`` element."""
    slots = _collect_slots(article)
    variable_slots = {slot for slot in slots if not _is_template(slot)}
    # Mostly constant text means the host served the same article repeatedly, so keep every slot.
    if 2 * sum(slot.chars for slot in variable_slots) < sum(
        slot.chars for slot in slots
    ):
        return set(slots)
    if article.label.tag != "article":
        return variable_slots
    return variable_slots.union(
        *(
            _collect_slots(term)
            for term in walk(article)
            if term.label.tag in _HEADING_LIKE_TAGS
        )
    )


def _is_template(slot: SlotStats) -> bool:
    return slot.constant is not None and slot.pages >= MIN_TEMPLATE_PAGES


def _content_weight(term: Term) -> float:
    """Estimate the characters per page in a subtree, down-weighting links and constant text."""
    if not (slot := term.slot):
        return sum(map(_content_weight, term.children))
    chars_per_page = (slot.chars - 0.9 * slot.link_chars) / (slot.pages + 1)
    return (
        chars_per_page / 100
        if slot.constant is not None and slot.pages > 1
        else chars_per_page
    )


def _remove_boilerplate(page: Term) -> Term:
    page_weight = _content_weight(page)
    page_landmarks = _count_landmarks(page)

    def wraps_main_content(term: Term) -> bool:
        """Whether this only looks like furniture: a form around the page, an unclosed header."""
        tags = {node.label.tag for node in walk(term)}
        signals = (
            "h1" in tags,
            "article" in tags and _count_landmarks(term) == page_landmarks,
        )
        has_article = all(signals) if term.label.tag in _LAYOUT_TAGS else any(signals)
        return "main" in tags or has_article and _content_weight(term) > page_weight / 2

    def prune(term: Term) -> Term | None:
        if term.label.furniture and not wraps_main_content(term):
            return _find_header_headline(term)
        return term._replace(children=tuple(filter(None, map(prune, term.children))))

    return prune(page)


def _find_header_headline(term: Term) -> Term | None:
    """Return a header's ``<h1>`` if it varies across pages, as it then belongs to the article."""
    if "header" not in (term.label.tag, term.label.name):
        return None
    return next(
        (
            node
            for node in walk(term)
            if node.label.tag == "h1" and _has_variable_text(node)
        ),
        None,
    )


def _count_landmarks(term: Term) -> int:
    """Count the ``<article>`` elements and headlines in a subtree."""
    return sum(node.label.tag == "article" or _is_headline(node) for node in walk(term))


def _find_article(page: Term) -> Term:
    """Find the best ``<article>`` element, or else descend to the main text container."""
    semantic_terms = [
        term for term in walk(page) if term.label.tag in ("article", "main")
    ][::-1]
    for tag in ("article", "main"):
        if candidates := [
            term for term in semantic_terms if term.label.tag == tag and term.children
        ]:
            page = max(
                candidates,
                key=lambda term: (_has_headline(term), _content_weight(term)),
            )
            break
    while page.label.tag != "article" and (
        container := _find_article_container(page.children)
    ):
        page = container
    return page if page.label.tag == "article" else _remove_link_lists(page)


def _find_article_container(siblings: tuple[Term, ...]) -> Term | None:
    """Find the container with the headline and enough text, or else with most of the text."""
    total_weight = sum(map(_content_weight, siblings))
    # An article may span several sections with the same label, so none of them is the container.
    section_counts = Counter(term.label for term in siblings if _is_section(term))
    containers = [
        term
        for term in siblings
        if term.label.tag not in _PROSE_TAGS and section_counts[term.label] < 2
    ]
    for term in containers:
        headline_weight = sum(
            _content_weight(node) for node in walk(term) if node.label.tag == "h1"
        )
        if (
            _has_headline(term)
            and _content_weight(term) - headline_weight > total_weight * _MIN_TEXT_SHARE
        ):
            return term
    for term in containers:
        other_siblings = (other for other in siblings if other is not term)
        if _content_weight(term) > total_weight / 2 and not any(
            map(_belongs_to_article, other_siblings)
        ):
            return term
    return None


def _is_section(term: Term) -> bool:
    is_candidate = term.label.tag == "section" or bool(term.label.name)
    return is_candidate and any(
        c.label.tag in _PROSE_TAGS and _is_prose(c) for c in term.children
    )


def _has_headline(term: Term) -> bool:
    return any(map(_is_headline, walk(term)))


def _is_headline(term: Term) -> bool:
    """Check for a headline. A linked ``<h1>`` is the site name unless it varies across pages."""
    return term.label.tag == "h1" and (_is_prose(term) or _has_variable_text(term))


def _has_variable_text(term: Term) -> bool:
    return any(slot.constant is None for slot in _collect_slots(term))


def _belongs_to_article(term: Term) -> bool:
    return _has_headline(term) or term.label.tag in _PROSE_TAGS and _is_prose(term)


def _is_prose(term: Term) -> bool:
    return any(
        not _is_template(slot) and 2 * slot.link_chars < slot.chars
        for slot in _collect_slots(term)
    )


def _remove_link_lists(term: Term) -> Term:
    def is_mostly_links(child: Term) -> bool:
        return (
            sum(2 * slot.link_chars - slot.chars for slot in _collect_slots(child)) > 0
        )

    content_children = (
        c for c in term.children if c.label.tag in _PROSE_TAGS or not is_mostly_links(c)
    )
    return term._replace(children=tuple(content_children))
