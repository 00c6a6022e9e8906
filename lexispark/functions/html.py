"""Column expressions that turn raw HTML into a title and main article text.

A regular-expression pipeline, all JVM-side: scripts, styles, comments,
navigation and footers are removed before any other tag, so markup inside a
script string (such as ``</p>``) cannot end a paragraph early. The article is
the first ``<article>`` element. On pages without one, :func:`main_text` finds the
story among the blocks of the body. Block tags become line breaks, other tags
disappear, entities are decoded with ``&amp;`` last, and blank lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements removed with their content before extraction.
DROPPED_ELEMENTS = ("script", "style", "noscript", "template", "nav", "footer", "aside", "head")
# Tags that start or end a line of text.
BLOCK_TAGS = (
    "p", "div", "br", "hr", "li", "ul", "ol", "section", "article", "header", "main",
    "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "blockquote", "pre", "figure", "figcaption",
)
# Named entities decoded in article text; "&amp;" is decoded last so "&amp;lt;" stays "&lt;".
ENTITIES = (
    ("&quot;", '"'), ("&apos;", "'"), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"),
    ("&nbsp;", " "), ("&copy;", "©"), ("&middot;", "·"), ("&ndash;", "–"),
    ("&mdash;", "—"), ("&hellip;", "…"), ("&amp;", "&"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numbered_character(part: Column) -> Column:
    """The text behind one ``&#``, its number replaced by the character it names.

    What is no number of a character stays as written.
    """
    number = F.regexp_extract(part, "^([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});", 1)
    decimal = F.when(F.lower(F.substring(number, 1, 1)) == "x", F.conv(F.substring(number, 2, 6), 16, 10)).otherwise(number)
    code = decimal.try_cast("bigint")
    named = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(named, F.concat(character, F.substr(part, F.length(number) + 2))).otherwise(F.concat(F.lit("&#"), part))


def decode_entities(text) -> Column:
    """Replace numeric and common named entities by their characters."""
    parts = F.split(_col(text), "&#")
    numbered = F.concat(F.slice(parts, 1, 1), F.transform(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), _numbered_character))
    out = F.when(_col(text).contains("&#"), F.array_join(numbered, "")).otherwise(_col(text))
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_noise(html) -> Column:
    """Remove comments and non-content elements with their content."""
    out = F.regexp_replace(_col(html), "(?s)<!--.*?-->", " ")
    for tag in DROPPED_ELEMENTS:
        out = F.regexp_replace(out, f"(?is)<{tag}\\b[^>]*>.*?(</{tag}\\s*>|\\z)", " ")
    return out


def title(html) -> Column:
    """Text of the first ``<title>`` element, entities decoded and spaces collapsed."""
    raw = F.regexp_extract(_col(html), "(?is)<title\\b[^>]*>(.*?)</title\\s*>", 1)
    return F.trim(F.regexp_replace(decode_entities(raw), "\\s+", " "))


def to_text(fragment) -> Column:
    """Visible text of an HTML fragment, one line per block."""
    blocks = "|".join(BLOCK_TAGS)
    out = F.regexp_replace(_col(fragment), f"(?i)</?(?:{blocks})\\b[^>]*>", "\n")
    out = F.regexp_replace(out, "(?s)<[^>]*>", "")
    out = decode_entities(out)
    out = F.regexp_replace(out, "[ \\t\\f\\u000B\\u00A0]+", " ")
    out = F.regexp_replace(out, "(?m)^ +| +$", "")
    out = F.regexp_replace(out, "\\r", "")
    out = F.regexp_replace(out, "\\n{2,}", "\n")
    return F.regexp_replace(out, "^\\n+|\\n+\\z", "")


# Marks around link text and before paragraphs; HTML allows none of these characters.
LINK_START, LINK_END, PARAGRAPH = "\x01", "\x02", "\x03"
# Characters that a block has to offer beyond its links to count as part of a story.
PARAGRAPH_COST = 25
BLOCK_COST = 60


def _let(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _mark_links(fragment: Column) -> Column:
    """Put the text of every link on one line between :data:`LINK_START` and :data:`LINK_END`."""
    def link(part: Column) -> Column:
        inner = F.regexp_replace(F.substring_index(part, LINK_END, 1), "<[^>]*>|\\s+", " ")
        rest = F.when(part.contains(LINK_END), F.substr(part, F.position(F.lit(LINK_END), part) + 1)).otherwise("")
        return F.concat(F.lit(LINK_START), inner, F.lit(LINK_END), rest)

    closed = F.regexp_replace(fragment, "(?i)</a\\s*>", LINK_END)
    parts = F.split(closed, "(?i)<a\\b[^>]*>")
    return _let(parts, lambda p: F.concat(
        F.replace(p[0], F.lit(LINK_END)), F.array_join(F.transform(F.slice(p, 2, F.greatest(F.size(p), F.lit(1))), link), "")))


def _block(line: Column) -> Column:
    """One line of marked text as ``text, gain, linked``."""
    text = F.trim(F.translate(line, LINK_START + LINK_END + PARAGRAPH, ""))
    plain = F.length(F.regexp_replace(line, f"{LINK_START}[^{LINK_END}]*{LINK_END}", ""))
    linked = F.length(line) - plain
    cost = F.when(line.contains(PARAGRAPH), PARAGRAPH_COST).otherwise(BLOCK_COST)
    return F.struct(text.alias("text"), F.greatest(plain - 2 * linked - cost, -cost).alias("gain"), (linked > plain).alias("linked"))


def _best_run(gains: Column) -> Column:
    """The run of consecutive blocks with the largest total gain, as ``best, start, stop`` (zero-based, end excluded)."""
    def state(best, start, stop, total, since, at) -> Column:
        return F.struct(best.alias("best"), start.alias("start"), stop.alias("stop"),
                        total.alias("total"), since.alias("since"), at.alias("at"))

    def add(s: Column, gain: Column) -> Column:
        fresh = s["total"] <= 0
        total, since, at = F.when(fresh, gain).otherwise(s["total"] + gain), F.when(fresh, s["at"]).otherwise(s["since"]), s["at"] + 1
        better = total > s["best"]
        return state(F.when(better, total).otherwise(s["best"]), F.when(better, since).otherwise(s["start"]),
                     F.when(better, at).otherwise(s["stop"]), total, since, at)

    return F.aggregate(gains, state(*[F.lit(0)] * 6), add)


def main_text(fragment) -> Column:
    """The story of a page body, one line per block, without menus and lists of links.

    Every block gains its characters outside links and loses twice those within links
    and a fixed cost, which is lower for paragraphs and the most it can lose. The story is the run of blocks with the
    largest total, so a short line between paragraphs stays, while menus, teasers and
    notices on either side don't. Blocks within it that are mostly links are left out.
    A body in which no block gains anything is returned whole.
    """
    marked = F.regexp_replace(F.translate(_col(fragment), LINK_START + LINK_END + PARAGRAPH, ""), "(?i)<p\\b[^>]*>", f"<p>{PARAGRAPH}")
    blocks = F.filter(F.transform(F.split(to_text(_mark_links(marked)), "\n"), _block), lambda b: b["text"] != "")

    def story(blocks: Column) -> Column:
        run = _best_run(F.transform(blocks, lambda b: b["gain"]))
        chosen = _let(run, lambda r: F.when(r["best"] > 0, F.filter(
            F.slice(blocks, r["start"] + 1, r["stop"] - r["start"]), lambda b: ~b["linked"])).otherwise(blocks))
        return F.array_join(F.transform(chosen, lambda b: b["text"]), "\n")

    return _let(blocks, story)


def article_text(html) -> Column:
    """Main article text: ``<article>`` when present, else the story found in ``<body>`` or the whole page."""
    def extract(cleaned: Column) -> Column:
        article = F.regexp_extract(cleaned, "(?is)<article\\b[^>]*>(.*?)(?:</article\\s*>|\\z)", 1)
        body = F.regexp_extract(cleaned, "(?is)<body\\b[^>]*>(.*?)(?:</body\\s*>|\\z)", 1)
        has_article = F.regexp_like(cleaned, F.lit("(?is)<article\\b"))
        has_body = F.regexp_like(cleaned, F.lit("(?is)<body\\b"))
        return F.when(has_article, to_text(article)).otherwise(main_text(F.when(has_body, body).otherwise(cleaned)))

    return _let(strip_noise(html), extract)
