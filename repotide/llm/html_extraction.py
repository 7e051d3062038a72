"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Article content has many characters per tag and little link text. The node with the highest sum of
child densities is the main content node. The minimum density on its path to the body is the
threshold for including other nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import Columns, map_texts
from repotide.llm.corpus import sanitize_text
from repotide.llm.html_tree import HEADINGS, TEXT_RUN, Node, parse_blocks
from repotide.plans.shipping import ships_with_tasks

# Elements that hold running text, as opposed to layout containers.
_PROSE_TAGS = HEADINGS | {
    TEXT_RUN,
    *"blockquote dd dl dt figure li ol p pre ul".split(),
}
# Score multiplier for an `<article>` or the headline's container, so that an unlabeled comment
# section does not outscore it.
_HEADLINE_WEIGHT = 4
# Length limit for call-to-action blocks such as "Back to top" or "Share this".
_CALL_TO_ACTION_CHARS = 60
# Length limit for standalone lines such as a site tagline or copyright notice.
_NOTICE_CHARS = 200


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, extracted article `text` and its length `n_chars`.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. `<br>` ends a block.

    Each row is parsed independently and in full, even if its `html` is large, deeply nested or
    malformed. There is no shuffle, so duplicate rows and rows with null IDs or URLs are preserved.
    Null HTML and pages without an article produce an empty string. Density ties go to the first
    node. Other columns are ignored, and empty input produces an empty result.
    """
    sanitized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    articles = map_texts(
        sanitized_pages, _extract_batch, "page_id long, url string, text string"
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


@ships_with_tasks
def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts = [extract_page_text(html) for html in batch["text"].to_pylist()]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse_blocks(html.removeprefix("\N{BOM}"))
    _propagate_boilerplate(nodes)
    _compute_densities(nodes)
    best_node = max(nodes, key=_weighted_density_sum)
    if best_node.density_sum <= 0:
        return ""
    threshold = min(node.density for node in _path_to_body(best_node))

    content = set(_select_article_nodes(best_node, threshold, nodes))
    for node in nodes:
        if (
            node.parent in content
            and not node.furniture
            and not _is_menu(node, threshold)
        ):
            content.add(node)
    text_runs = [node for node in nodes if node.pieces and node.chars]
    if first_run := next((run for run in text_runs if run in content), None):
        if first_run.parent.tag not in HEADINGS:
            content.update(_find_preceding_headline(first_run, nodes))
        leading_nodes = nodes[nodes.index(first_run) : nodes.index(best_node)]
        content.update(
            set(leading_nodes).intersection(_find_preceding_headline(best_node, nodes))
        )
    return "\n".join(
        " ".join("".join(run.pieces).split()) for run in text_runs if run in content
    )


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalized by the node's proportion of link text and link tags."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_penalty = node.chars * (
        node.link_chars / (node.chars - node.link_chars) + page_link_ratio
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    )
    # The +1 terms keep the logarithm defined for pages without links and for single characters.
    return (
        node.chars
        / tags
        * math.log(inverse_link_ratio + 1, math.log(link_penalty + math.e + 1))
    )


def _weighted_density_sum(node: Node) -> float:
    has_headline = node.tag != "body" and any(
        child.tag == "h1" for child in node.children
    )
    return node.density_sum * _HEADLINE_WEIGHT ** (
        has_headline + (node.tag == "article")
    )


def _find_preceding_headline(target: Node, nodes: list[Node]) -> list[Node]:
    """Return the text runs of the last `<h1>` before `target`, unless it is a link or site title."""
    headlines = [node for node in nodes[: nodes.index(target)] if node.tag == "h1"]
    if not headlines or headlines[-1].links:
        return []
    headline_root, article_root = (
        list(_path_to_body(node))[-2] for node in (headlines[-1], target)
    )
    if headlines[-1].furniture and headline_root is not article_root:
        return []
    return [run for run in headlines[-1].children if run.pieces and run.chars]


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag (`furniture`) to descendants, exempting article wrappers.

    A wrapper, such as `<form>` or `<div class="with-sidebar">`, contains either the `<main>`
    element, or the headline and more text than the page has outside of boilerplate.
    """
    if not any(node.furniture for node in nodes):
        return
    content_chars = {node: node.chars - node.link_chars for node in nodes}
    nodes_containing = {
        tag: {node for node in nodes if node.tag == tag} for tag in ("main", "h1")
    }
    for node in reversed(nodes[1:]):
        content_chars[node.parent] += 0 if node.furniture else content_chars[node]
        for containers in nodes_containing.values():
            if node in containers:
                containers.add(node.parent)
    for node in nodes[1:]:
        has_article = (
            node in nodes_containing["h1"]
            and content_chars[node] > content_chars[nodes[0]]
        )
        is_wrapper = node in nodes_containing["main"] or (
            has_article and node.tag not in ("header", "nav", "aside")
        )
        node.furniture = node.parent.furniture or (node.furniture and not is_wrapper)


def _compute_densities(nodes: list[Node]) -> None:
    """Compute subtree totals and densities in place. Boilerplate text counts as link text."""
    for node in reversed(nodes[1:]):
        if node.furniture:
            node.link_chars = node.chars
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + (node.tag != TEXT_RUN)
        node.parent.links += node.links
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density


def _select_article_nodes(
    best_node: Node, threshold: float, nodes: list[Node]
) -> Iterator[Node]:
    """Yield `best_node` or its enclosing `<article>`, plus related siblings on the path to the body.

    These are prose siblings of `best_node` and any container that meets the threshold, excluding
    boilerplate. Unlabeled notices and comment sections are filtered out by their structure, but a
    container of the same kind as its sibling on the path is exempt from that filter.
    """
    article = next(
        (node for node in _path_to_body(best_node) if node.tag == "article"), None
    )
    path = list(_path_to_body(article or best_node))
    yield path[0]
    in_flow, candidates = article is None, []
    for node in path[:-1]:
        in_flow = in_flow and (node.tag in _PROSE_TAGS or node.parent.tag != "body")
        for sibling in node.parent.children:
            if sibling is node or sibling.furniture or _is_menu(sibling, threshold):
                continue
            is_labeled = node.classes or node.tag == "section"
            is_same_kind = is_labeled and (sibling.tag, sibling.classes) == (
                node.tag,
                node.classes,
            )
            is_continuation = (
                in_flow and sibling.tag in _PROSE_TAGS and sibling.density > 0
            )
            if is_continuation or (is_same_kind and sibling.density >= threshold):
                yield sibling
            elif sibling.density >= threshold:
                candidates.append(sibling)
        in_flow = in_flow and (
            node.parent.tag in _PROSE_TAGS or len(node.parent.children) == 1
        )
    comment_sections = _find_comment_sections(nodes) if candidates else set()
    yield from (
        block
        for block in candidates
        if block not in comment_sections and not _is_notice(block)
    )


def _is_notice(node: Node) -> bool:
    """Return whether the only non-link text in `node` is one short line outside any paragraph."""
    while (
        len(text_children := [child for child in node.children if child.density > 0])
        == 1
    ):
        if node.tag in _PROSE_TAGS:
            return False
        node = text_children[0]
    return not text_children and node.chars < _NOTICE_CHARS


def _find_comment_sections(nodes: list[Node]) -> set[Node]:
    """Find nodes made up mostly of posts: sibling containers that each start with a single link."""
    starts_with_link, post_chars = set(), {}
    for node in reversed(nodes):
        children = [child for child in node.children if child.chars]
        if (
            (node.links == 1)
            if node.density == 0
            else (children and children[0] in starts_with_link)
        ):
            starts_with_link.add(node)
        posts = [
            child
            for child in children
            if child in starts_with_link and child.density > 0
        ]
        if len(posts) > 1:
            post_chars |= {post: post.chars for post in posts}
        post_chars[node] = sum(post_chars[child] for child in children)
    return {node for node in nodes if 2 * post_chars[node] > node.chars}


def _is_menu(node: Node, threshold: float) -> bool:
    """Return whether `node` is a link list or call-to-action block below the density threshold."""
    link_ratio = node.link_chars / max(node.chars, 1)
    is_link_list = (
        node.links > 1 and link_ratio > 2 / 3 and node.tag not in ("p", TEXT_RUN)
    )
    is_call_to_action = (
        node.tag == "div"
        and node.links > 0
        and link_ratio > 1 / 3
        and node.chars < _CALL_TO_ACTION_CHARS
    )
    return (is_link_list or is_call_to_action) and node.density < threshold
