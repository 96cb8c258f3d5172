"""Extract article text from web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A page's
tokens are its elements and text blocks, distinguished by role. Tokens generated by the same part of
a template occur equally often in every page, so they share an *occurrence vector* and form an
equivalence class.

1. Spark aggregates a fingerprint of each token's vector, so no task needs all of a host's pages.
2. A host's frequent tokens are grouped into classes, and the valid classes nest to form a template.
3. Text that the template does not generate fills *slots*. The slot with the most text locates the
   article, and is extracted along with the other slots in the same non-repeating container.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import TextBuffer, iter_chunks, per_text
from leadlake.llm.documents import extract_host, unwrap_rows, text_or_empty, wrap_rows
from leadlake.llm.html_blocks import BOILERPLATE_TAGS, Page, Role
from leadlake.llm.workspace import Workspace, store_result
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys_from_counts

MOST_BROADCAST_BYTES = 16 << 20

# Tags that structure article text, and landmark tags that mark the main content.
FLOW_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section "
    "table tbody td tfoot th thead tr ul".split()
)
PROSE_TAGS = FLOW_TAGS - {"ol", "ul"}
NON_CONTAINER_TAGS = FLOW_TAGS - {"section", "td"}
LANDMARK_TAGS = frozenset({"article", "main"})
# Score multipliers for text inside landmarks, records and boilerplate when locating the article.
LANDMARK_WEIGHT, RECORD_WEIGHT, FURNITURE_WEIGHT = 20.0, 0.1, 0.001
FIXED_TEXT_WEIGHT = 0.01

TOKEN_FIELDS = ("host", "token", "parent", "depth", "page", "occurrences", "chars", "unlinked")
TEXT_DEPTH = -1


class Slot(NamedTuple):
    """Statistics for one role, computed across a host's pages or from a single page.

    Attributes:
        own_chars: Characters per page, excluding link text and template text.
        chars: Total characters per page.
        repeats: Whether the element can occur more than once in a page.
        is_record: Whether it repeats together with other elements, as comments or teasers do.
    """

    own_chars: int
    chars: int
    repeats: bool
    is_record: bool


FIXED_TEXT_SLOT = Slot(-1, -1, False, False)


def extract_articles(pages: DataFrame, min_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Add a ``text`` column to ``pages`` (url, html): the article's blocks in order, one per line.

    Character references are decoded and whitespace is collapsed. Null or empty html, or a page
    with only boilerplate, gives empty text. Duplicate pages count once as template evidence. Pages
    without a host, or whose layout is too rare for a template, fall back to single-page statistics.
    If slots tie, the first in the page is selected as the article.

    Args:
        min_share: Minimum fraction of a host's pages that a template token must occur in. This caps
            a template at ``1 / min_share`` times the token count of an average page.
        min_pages: Minimum number of pages that a text must occur in to count as template text.
    """
    host = F.when(extract_host("url").isNotNull(), F.xxhash64(extract_host("url")))
    with Workspace(pages.sparkSession) as workspace:
        host_pages = pages.select(host.alias("host"), text_or_empty("html").alias("html"))
        page_counts = workspace.store(host_pages.groupBy("host").count())
        hot_hosts = find_hot_keys_from_counts(page_counts, "host", "count")
        vectors = _build_occurrence_vectors(host_pages.where("host IS NOT NULL"), min_pages)
        frequent = lookup_join(vectors, page_counts, "host", hot=hot_hosts, salt_by=["token"]).where(
            F.col("pages") >= min_share * F.col("count")
        )
        inferred = frequent.groupBy("host").applyInArrow(_infer_template, "host long, template binary")
        templates = store_result(inferred)
    wrapped = wrap_rows(pages, host=host)
    estimated_bytes = templates.agg(F.sum(F.length("template") + 32)).first()[0] or 0
    if estimated_bytes <= MOST_BROADCAST_BYTES:
        joined = wrapped.join(F.broadcast(templates), "host", "left")
    else:
        joined = lookup_join(wrapped, templates, "host", "left", hot_hosts, salt_by=["row.url"])
    text = per_text(_extract_article_batch, "string", text_or_empty("row.html"), F.col("template"))
    return unwrap_rows(joined, text=text)


def _build_occurrence_vectors(pages: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate each token's totals and vector fingerprint, dropping texts below ``min_pages``."""
    tokens = pages.mapInArrow(_tokens, ", ".join(f"{name} long" for name in TOKEN_FIELDS))
    # Each page sets one of 64 bits and duplicates set the same bit, so the bit count is a lower
    # bound on distinct pages. Vector entries are hashed to 32 bits so their sums do not overflow.
    hash_sums = [F.sum(F.hash("page", "occurrences", F.lit(seed))) for seed in range(2)]
    totals = tokens.groupBy("host", "token", "parent", "depth").agg(
        F.xxhash64(*hash_sums).alias("vector"),
        F.count("*").alias("pages"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(page & 63))))").alias("different_pages"),
        *[F.sum(name).alias(name) for name in ("occurrences", "chars", "unlinked")],
    )
    has_min_pages = (F.col("pages") >= min_pages) & (F.col("different_pages") >= min(min_pages, 32))
    return totals.where((F.col("depth") != TEXT_DEPTH) | has_min_pages)


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per token per page. An element's character counts exclude its descendants."""
    for rows, texts in iter_chunks(batches, "html"):
        root, values = Role(), []
        for host, html in zip(rows["host"].to_pylist(), texts):
            page = Page(html.decode(errors="replace"), root)
            page_key = xxhash.xxh3_64_intdigest(html) >> 1
            for role, totals in _compute_role_totals(page).items():
                values += host, role.key, role.parent.key, role.depth, page_key, *totals
            for block, count in Counter(page.blocks).items():
                values += host, block.key, block.role.key, TEXT_DEPTH, page_key, count
                values += count * len(block.text), count * block.unlinked_chars
        columns = np.array(values, np.int64).reshape(-1, len(TOKEN_FIELDS)).T
        yield pa.record_batch(dict(zip(TOKEN_FIELDS, columns)))


def _compute_role_totals(page: Page) -> dict[Role, list[int]]:
    totals = {role: [count, 0, 0] for role, count in Counter(page.elements).items()}
    for role, text, unlinked_chars in page.blocks:
        if role.parent:
            totals[role][1] += len(text)
            totals[role][2] += unlinked_chars
    return totals


def _infer_template(frequent: pa.Table) -> pa.Table:
    """Infer a host's template, serialised as each token's key and :class:`Slot` fields."""
    tokens = {token["token"]: token for token in frequent.to_pylist()}
    equivalence_classes = defaultdict(list)
    for token in tokens.values():
        equivalence_classes[token["vector"]].append(token)
    template, fixed_chars, record_keys = {}, Counter(), set()
    for members in equivalence_classes.values():
        elements = [token for token in members if token["depth"] != TEXT_DEPTH]
        if not _is_valid_class(members, elements, tokens):
            continue
        for token in members:
            if token["depth"] == TEXT_DEPTH:
                template[token["token"]] = FIXED_TEXT_SLOT
                fixed_chars[token["parent"]] += token["unlinked"]
        outermost = min(elements, key=lambda token: (token["depth"], token["token"]))
        if len(elements) > 1 and outermost["occurrences"] > outermost["pages"]:
            record_keys.add(outermost["token"])
    for key, token in tokens.items():
        if token["depth"] != TEXT_DEPTH:
            template[key] = Slot(
                own_chars=-(-(token["unlinked"] - fixed_chars[key]) // token["pages"]),
                chars=-(-token["chars"] // token["pages"]),
                repeats=token["occurrences"] > token["pages"],
                is_record=key in record_keys,
            )
    packed = np.array([(key, *slot) for key, slot in template.items()], np.int64).tobytes()
    return pa.table({"host": frequent["host"][:1], "template": [packed]})


def _is_valid_class(members: list[dict], elements: list[dict], tokens: dict[int, dict]) -> bool:
    """Check that an equivalence class has markup and is nested in one element of an outer class.

    This rejects texts that merely co-occur, such as the lines of a duplicated article.
    """
    if not elements:
        return False
    min_depth = min(token["depth"] for token in elements)
    container_keys = set()
    for token in members:
        while token["parent"] in tokens and tokens[token["parent"]]["depth"] >= min_depth:
            token = tokens[token["parent"]]
            if token["vector"] == members[0]["vector"]:
                break
        else:
            container_keys.add(token["parent"])
    return len(container_keys) == 1


def _extract_article_batch(pages: TextBuffer, templates: pa.Array) -> pa.Array:
    root, template_cache, articles = Role(), {}, []
    for html, packed in zip(pages, TextBuffer.of(templates)):
        if packed not in template_cache:
            rows = np.frombuffer(packed, np.int64).reshape(-1, 1 + len(Slot._fields)).tolist()
            template_cache[packed] = {key: Slot(*fields) for key, *fields in rows}
        articles.append(_extract_article(Page(html.decode(errors="replace"), root), root, template_cache[packed]))
    return pa.array(articles, pa.string())


def _extract_article(page: Page, root: Role, template: dict[int, Slot]) -> str:
    root_chars = sum(block.unlinked_chars for block in page.blocks if block.role is root)
    # Insertion order puts parents before their children.
    page_slots = {root: Slot(root_chars, root_chars, False, False)} | {
        role: Slot(unlinked, chars, count > 1, False)
        for role, (count, chars, unlinked) in _compute_role_totals(page).items()
    }
    slots = {role: template.get(role.key, slot) for role, slot in page_slots.items()}
    main_role = _find_main_role(page, slots)
    if main_role is None:
        return ""
    # An article repeated on most of a host's pages is mistaken for template text, so fall back to
    # single-page statistics.
    if 2 * slots[main_role].own_chars < slots[main_role].chars:
        slots, template = page_slots, {}
    article_roles = _find_article_roles(main_role, slots)
    blocks = (block for block in page.blocks if block.role in article_roles and block.key not in template)
    return "\n".join(block.text for block in blocks)


def _find_main_role(page: Page, slots: dict[Role, Slot]) -> Role | None:
    """Return the role with the highest content score among those with text in this page."""
    weights, landmark_roles = {None: 1.0}, set()
    for role, slot in slots.items():
        if role.tag in LANDMARK_TAGS or role.parent in landmark_roles:
            landmark_roles.add(role)
        # Some sites wrap whole pages in a form, or in an element named after its sidebar, so these
        # are down-weighted rather than excluded.
        if role.tag == "form" or slot.is_record and role.tag != "section" and not role.furniture:
            weight = RECORD_WEIGHT
        elif role.furniture:
            weight = 0.0 if role.tag in BOILERPLATE_TAGS or role.parent in landmark_roles else FURNITURE_WEIGHT
        else:
            weight = 1.0
        weights[role] = weights[role.parent] * weight

    def score_role(role: Role) -> float:
        if role.furniture or role.parent and role.parent.furniture:
            return 0.0
        chars = slots[role].own_chars + FIXED_TEXT_WEIGHT * slots[role].chars
        return chars * weights[role] * (LANDMARK_WEIGHT if role in landmark_roles else 1.0)

    roles_with_text = dict.fromkeys(block.role for block in page.blocks)
    return max(filter(score_role, roles_with_text), key=score_role, default=None)


def _find_article_roles(main_role: Role, slots: dict[Role, Slot]) -> set[Role]:
    """Return the roles in the article container, excluding boilerplate, records and link lists."""
    ancestors = [main_role]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    candidates = (role for role in ancestors if role.tag not in NON_CONTAINER_TAGS and not slots[role].repeats)
    container = next((role for role in ancestors if role.tag == "article"), None) or next(candidates)
    article_roles, headers = set(ancestors[: ancestors.index(container) + 1]), set()

    subtree_content_chars, subtree_chars = Counter(), Counter()
    for role in reversed(slots):
        subtree_content_chars[role] += slots[role].own_chars
        subtree_chars[role] += slots[role].chars
        subtree_content_chars[role.parent] += subtree_content_chars[role]
        subtree_chars[role.parent] += subtree_chars[role]
    for role, slot in slots.items():
        if role.parent in article_roles:
            is_mostly_content = not slot.is_record and 2 * subtree_content_chars[role] >= subtree_chars[role]
            is_prose = is_mostly_content or role.tag in PROSE_TAGS
            if role.tag == "header":
                headers.add(role)
            elif is_prose and not role.furniture:
                article_roles.add(role)
        elif role.parent in headers and role.tag == "h1" and container.tag == "article":
            article_roles.add(role)
    return article_roles
