"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Stripping the markup turns a page into a list of lines, with blank lines inserted between layout boxes. Summing text
lengths over a sliding window of lines gives a text density that rises sharply where prose begins and drops to zero
where it ends. The highest-scoring dense region is the body. Other regions are included if they continue it in the
same part of the layout, for example after an advert or under the next subheading.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.page_lines import HEADING_TAGS, Box, Line, extract_page_lines
from skyledger.llm.rows import sanitize_text
from skyledger.llm.texts import chunked_udf

# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*+(?:readers?'? )?(?:comments?|responses|leave a \w+|kommentare|commentaires|comentarios)[\W\d]*"
)


@dataclass(frozen=True)
class LineBlockConfig:
    """Extraction settings. ``window`` is the lines per block; ``surge`` is the density threshold in characters."""

    window: int = 3
    surge: int = 80


@dataclass(frozen=True)
class _TextRegion:
    """A run of consecutive lines with nonzero text density, and its peak density."""

    lines: list[Line]
    peak: int

    @property
    def box(self) -> Box:
        return self.lines[0].box

    def has_title(self) -> bool:
        return any(line.tag == "h1" for line in self.lines)


def _select_candidate_lines(lines: list[Line], gap: int) -> list[Line | None]:
    """Return the lines before the comment section, padded between boxes and limited to titled articles if any exist."""
    titled_articles = {
        line.article for line in lines if line.tag == "h1" and line.article
    }
    lines = [
        line for line in lines if not titled_articles or line.article in titled_articles
    ]
    title_index = next((i for i, line in enumerate(lines) if line.tag == "h1"), 0)
    comment_heading_matches = (
        line.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(line.text)
        for line in lines
    )
    comments_start = next(
        (
            i
            for i, match in enumerate(comment_heading_matches)
            if match and i > title_index + 1
        ),
        None,
    )
    padded_lines = []
    for _, box_lines in groupby(
        lines[:comments_start], lambda line: (line.box, line.article)
    ):
        padded_lines += [*[None] * gap, *box_lines]
    return padded_lines


def _find_text_regions(lines: list[Line | None], window_size: int) -> list[_TextRegion]:
    weights = [line.weight if line else 0 for line in lines]
    density = [sum(weights[start : start + window_size]) for start in range(len(lines))]
    regions = []
    for has_text, run in groupby(range(len(density)), lambda start: density[start] > 0):
        if has_text:
            starts = list(run)
            run_start, run_stop = starts[0], starts[-1] + 1
            regions.append(
                _TextRegion(
                    lines[run_start + window_size - 1 : run_stop],
                    max(density[run_start:run_stop]),
                )
            )
    return regions


def _find_body_index(regions: list[_TextRegion], threshold: int) -> int:
    """Return the index of the highest-scoring region whose peak density reaches ``threshold``.

    The score is the total line weight, tripled if the region is in an article element or contains or follows a title.
    """

    def score_region(index: int) -> int:
        region = regions[index]
        follows_title = index > 0 and regions[index - 1].lines[-1].tag == "h1"
        has_content_hint = (
            region.lines[0].article or region.has_title() or follows_title
        )
        return sum(line.weight for line in region.lines) * (
            3 if has_content_hint else 1
        )

    return max(
        (i for i, region in enumerate(regions) if region.peak >= threshold),
        key=score_region,
    )


def _expand_body_regions(
    regions: list[_TextRegion], body_index: int, threshold: int
) -> list[int]:
    """Return the indices of the body, the regions that continue it and any tables between them."""
    body_box = regions[body_index].box
    article = regions[body_index].lines[0].article
    if article and article.tag == "article":
        return [
            i for i, region in enumerate(regions) if region.lines[0].article is article
        ]

    def continues_body(region: _TextRegion) -> bool:
        box = region.box
        is_matching_sibling = (box.parent, box.tag, box.style) == (
            body_box.parent,
            body_box.tag,
            body_box.style,
        )
        is_body_section = (is_matching_sibling and bool(body_box.style)) or (
            box.tag == "section" and (is_matching_sibling or box.parent is body_box)
        )
        is_intro = (
            box is body_box.parent and box.parent is not None and region.has_title()
        )
        return (
            box is body_box
            or is_intro
            or (is_body_section and region.peak >= threshold)
        )

    indices = {i for i, region in enumerate(regions) if continues_body(region)}
    return [
        i
        for i in range(min(indices), max(indices) + 1)
        if i in indices or regions[i].box.tag == "td"
    ]


def extract_main_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of one page. The density threshold is capped at the page's peak to handle short pages."""
    regions = _find_text_regions(
        _select_candidate_lines(extract_page_lines(html), blocks.window), blocks.window
    )
    if not regions:
        return ""
    threshold = min(blocks.surge, max(region.peak for region in regions))
    body_indices = _expand_body_regions(
        regions, _find_body_index(regions, threshold), threshold
    )
    lines = [line for i in body_indices for line in regions[i].lines]
    if body_indices[0] > 0 and all(line.tag != "h1" for line in lines):
        lines = [
            line for line in regions[body_indices[0] - 1].lines[-1:] if line.tag == "h1"
        ] + lines
    return "\n".join(line.text for line in lines)


def _extract_main_text_batch(pages: pa.Array, blocks: LineBlockConfig) -> pa.Array:
    return pa.array(
        [extract_main_text(html, blocks) for html in pages.to_pylist()], pa.string()
    )


def with_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the main text of ``html`` as ``text``, with one line per block, entities decoded and whitespace collapsed.

    Each page is processed independently and in full, without a shuffle. Duplicate rows are preserved and empty input
    returns no rows. Null, empty or navigation-only HTML yields an empty string, and malformed markup is parsed on a
    best-effort basis. If regions tie on score, the first is the body. An existing ``text`` column is replaced.
    """
    return pages.withColumn(
        "text",
        chunked_udf(partial(_extract_main_text_batch, blocks=blocks), "string")(
            sanitize_text("html")
        ),
    )
