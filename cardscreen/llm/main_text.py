"""The main text of web pages: the best-scoring contiguous stretch of words and tags.

Words score one point, tags cost what they cost on labelled pages: a tag found
mostly outside of main texts is dear, one found mostly inside is cheap. A linear
scan finds the stretch with the highest total. Elements that never hold main text,
such as menus, neither score nor appear in the result. Nor do forms and elements named
like an aside, unless they hold marked main text or most of the page's words. A header
with a heading stays if it lies inside an element that marks main text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.shipping import ship

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose text belongs together and apart from its neighbours.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold main text; left open, they hide nothing.
ASIDE = frozenset("nav header footer aside button select dialog menu head noscript template svg".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of class, id and role names that hint at such an element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disclaimer footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted related replies respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold the main text where a page marks it.
MAIN = frozenset({"article", "main"})
NEVER_ASIDE = MAIN | {"html", "body"}
#: Share of a page's words above which an element is no aside: on pages without marked main text, and with it elsewhere.
MOST = (0.5, 0.9)


@dataclass
class Page:
    """What is left of a page: texts (block number, text) and tag names, in order."""

    parts: list[tuple[int, str] | str] = field(default_factory=list)
    mains: list[tuple[int, int]] = field(default_factory=list)  # ranges of parts inside MAIN


def _named_aside(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    named = " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m))).lower()
    return not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", named))


def parse(page: str) -> Page:
    """Split a page, leaving out scripts, comments and elements that hold no main text."""
    tags, last, texts = [], 0, []
    tagged = page.rfind(">") + 1  # no tag ends after it, so none is searched for
    for m in _TOKEN.finditer(page, 0, tagged):
        texts.append(page[last:m.start()])
        last = m.end()
        if last == tagged and (m[0].startswith("<!--") and not m[0].endswith("-->")
                               or m[1] and not re.search(r"</\w+\s*>\Z", m[0])):
            last = len(page)  # a comment or script that is never closed hides the rest
        name = (m[3] or m[6] or "").lower()
        tags.append((name, bool(m[2] or m[5]), m[4] or m[7] or ""))
    texts.append(page[last:])

    opened: dict[str, list[int]] = {}
    closed_at: dict[int, int] = {}
    for i, (name, closing, _) in enumerate(tags):
        if not closing:
            if name != "svg" or not tags[i][2].endswith("/"):
                opened.setdefault(name, []).append(i)
        elif opened.get(name):
            closed_at[opened[name].pop()] = i

    marks = [i for i, (name, closing, attributes) in enumerate(tags)
             if name in MAIN and not closing and i in closed_at and not _named_aside(attributes)]
    words, aside_to = [0], -1  # words before each tag, without those in ASIDE
    for i, text in enumerate(texts):
        words.append(words[-1] + (len(text.split()) if i > aside_to else 0))
        if i < len(tags) and i > aside_to and tags[i][0] in ASIDE and not tags[i][1]:
            aside_to = closed_at.get(i, aside_to)

    headings = [i for i, (name, closing, _) in enumerate(tags) if name in HEADINGS and not closing]
    marked_to = list(accumulate((closed_at[i] for i in marks), max))

    def is_aside(i: int) -> bool:
        name, _, attributes = tags[i]
        if name == "header" and bisect(headings, i) < bisect(headings, closed_at[i]):
            before = bisect(marks, i)
            return not before or marked_to[before - 1] < i  # an article's own headline belongs to it
        if name in ASIDE:
            return True
        if name in NEVER_ASIDE or not (name == "form" or _named_aside(attributes)):
            return False
        end = closed_at[i]
        holds_mark = bisect(marks, i) < bisect(marks, end)
        return not holds_mark and words[end + 1] - words[i + 1] <= MOST[bool(marks)] * words[-1]

    out, block, skip_to, begun = Page(), 0, -1, {}
    for i, text in enumerate(texts):
        if text and i > skip_to:
            out.parts.append((block, text))
        if i == len(tags):
            break
        name, closing, _ = tags[i]
        if name in BLOCKS:
            block += 1
        elif name == "br" and i > skip_to:
            out.parts.append((block, " "))
        if i <= skip_to or not name:
            continue
        if not closing and i in closed_at and is_aside(i):
            skip_to = closed_at[i]
            continue
        if name in MAIN and i in closed_at:
            begun[closed_at[i]] = len(out.parts)
        out.parts.append(name)
        if i in begun:
            out.mains.append((begun[i], len(out.parts)))
    return out


def best_stretch(page: Page, costs: dict[str, float], usual: float) -> tuple[int, int]:
    """The range of parts with the highest sum of words less tag costs."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, part in enumerate(page.parts):
        if isinstance(part, str):
            total -= costs.get(part, usual)
        else:
            total += len(part[1].split())
        if total > best:
            best, best_range = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    return best_range


def widened(stretch: tuple[int, int], mains: list[tuple[int, int]]) -> tuple[int, int]:
    """The stretch with the smallest marked range around it, or else around each of its ends."""
    low, high = stretch
    if low == high:
        return stretch

    def around(first: int, last: int) -> list[tuple[int, int]]:
        return sorted((m for m in mains if m[0] <= first and last < m[1]), key=lambda m: m[1] - m[0])[:1]

    ranges = [stretch, *(around(low, high - 1) or around(low, low) + around(high - 1, high - 1))]
    return min(a for a, _ in ranges), max(b for _, b in ranges)


def extract(page: str | None, costs: dict[str, float], usual: float = 1.0) -> str:
    """The main text, one line per block; empty if the page has none.

    Where the best stretch lies in an element that marks main text, or begins or
    ends in one, all of that element counts too, so that short first and last blocks
    are not lost. Marks never make the stretch shorter.
    """
    parsed = parse(page or "")
    low, high = widened(best_stretch(parsed, costs, usual), parsed.mains)
    blocks: dict[int, list[str]] = {}
    for part in parsed.parts[low:high]:
        if not isinstance(part, str):
            blocks.setdefault(part[0], []).append(part[1])
    lines = (" ".join(html.unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def tag_costs(labelled: Iterable[Page]) -> dict[str, float]:
    """What each tag costs, from pages that mark their main text.

    A tag's share outside of main texts, times the factor that makes the scan
    agree best with the marks. The marking tags themselves are left out.
    """
    pages = [p for p in labelled if p.mains]
    inside, everywhere = Counter(), Counter()
    for p in pages:
        everywhere.update(x for x in p.parts if isinstance(x, str))
        inside.update(x for a, b in p.mains for x in p.parts[a:b] if isinstance(x, str))
    share = {t: 1 - min(inside[t], n) / (n + 1) for t, n in everywhere.items() if t not in MAIN}

    def agreement(factor: float) -> float:
        costs, score = {t: factor * s for t, s in share.items()}, 0.0
        for p in pages:
            low, high = best_stretch(p, costs, 0.0)
            a, b = max(p.mains, key=lambda m: m[1] - m[0])
            score += max(0, min(b, high) - max(a, low)) / max(1, max(b, high) - min(a, low))
        return score

    factor = max((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=agreement)
    return {t: factor * s for t, s in share.items()}


def learn_tag_costs(pages: DataFrame, at_most: int = 500) -> dict[str, float]:
    """Fit the costs on at most ``at_most`` pages that mark their main text."""
    marked = pages.filter(F.regexp_like("html", F.lit("(?i)<(article|main)\\b"))).select("html")
    return tag_costs(parse(r["html"]) for r in marked.limit(at_most).toLocalIterator())


def main_texts(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """page_id, url and text of every page; a null or empty page has an empty text."""
    ship(pages.sparkSession)
    costs = learn_tag_costs(pages) if costs is None else costs

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[extract(h, costs) for h in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string")
