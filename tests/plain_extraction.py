"""Reference extraction and loading that processes one page and one run at a time.

Pages are parsed with the standard library's HTML parser, which the library itself does not use.
"""

import re
from datetime import timedelta
from html.parser import HTMLParser

from tests.support import read_stored_rows


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []

    def walk(self):
        """Yield (parent, child) for every descendant element and text node, depth first."""
        for child in self.content:
            yield self, child
            if isinstance(child, Node):
                yield from child.walk()

    def matches(self, selector):
        tag, *classes = selector.split(".")
        return tag in ("", self.tag) and set(classes) <= set(self.get("class").split())

    def all(self, selector, predicate=lambda node: True):
        nodes = (child for _, child in self.walk() if isinstance(child, Node))
        return [node for node in nodes if node.matches(selector) and predicate(node)]

    def first(self, selector, predicate=lambda node: True):
        return next(iter(self.all(selector, predicate)), None)

    def children(self, selector=""):
        return [
            node
            for node in self.content
            if isinstance(node, Node) and node.matches(selector)
        ]

    def get(self, name):
        return self.attributes.get(name) or ""

    def raw_text(self):
        return "".join(child for _, child in self.walk() if isinstance(child, str))

    def text(self):
        return self.raw_text().strip()


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("page")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes, self.open)
        self.open.content.append(node)
        if tag not in ("br", "img", "input", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        if tag == self.open.tag:
            self.open = self.open.parent

    def handle_data(self, text):
        self.open.content.append(text)


def _rank(text):
    return int(text) if re.fullmatch("[0-9]{1,8}", text) else None


def _parse_billboard(root, page):
    for position, item in enumerate(
        root.all("div.o-chart-results-list-row-container"), 1
    ):
        rank = item.first("span.c-label.a-font-primary-bold-l")
        title = item.first("h3.c-title")
        artist = item.first("span.c-label.a-no-trucate.a-font-primary-s")
        if (
            position <= 100
            and rank
            and title
            and artist
            and _rank(rank.text()) is not None
        ):
            yield position, _rank(rank.text()), None, title.text(), artist.text()


def _parse_bugs(root, page):
    def find_child(row, parent_selector, tag):
        return row.first(tag, lambda node: node.parent.matches(parent_selector))

    if (page["http_status"] or 0) >= 400:
        return
    bodies = [
        body
        for table in root.all("table.list.trackList")
        for body in table.all("tbody")
    ]
    for position, row in enumerate(
        (row for body in bodies for row in body.all("tr")), 1
    ):
        rank = find_child(row, "div.ranking", "strong")
        title = find_child(row, "p.title", "a")
        artist = find_child(row, "p.artist", "a")
        if rank and title and artist:
            ids = re.findall(r"bugs\.music\.listen\('([0-9]+)'", title.get("onclick"))
            yield position, _rank(rank.text()), "".join(
                ids[:1]
            ), title.text(), artist.text()


def _parse_genie(root, page):
    content = root.first("", lambda node: node.get("id") == "body-content")
    bodies = content.children("div")[3:4] if content else []
    for tag in ("div", "table", "tbody"):
        bodies = [child for node in bodies for child in node.children(tag)]
    if not bodies or not root.first("", lambda node: node.get("id") == "inc_date"):
        yield (None,) * 5
        return
    for position, row in enumerate(bodies[0].all("tr"), 1):
        rank_cell, info_cell = row.first(".number") or Node("none"), row.first(
            ".info"
        ) or Node("none")
        title = info_cell.first(".title")
        artist = info_cell.first(".artist")
        ranks = [
            _rank(child.strip())
            for child in rank_cell.content
            if isinstance(child, str)
        ]
        if not (ranks and title and artist):
            yield (None,) * 5
            return
        (title.first("span") or Node("none")).content.clear()
        music_name = title.raw_text().replace("\n", "").strip()
        yield position, ranks[0], row.attributes.get(
            "songid"
        ), music_name, artist.text()


def _parse_spotify(root, page):
    chart = root.first("div", lambda node: node.get("data-testid") == "charts-table")
    if not chart or re.search(
        "No data available|데이터를 사용할 수 없습니다", page["html"]
    ):
        return
    for position, row in enumerate(chart.first("tbody").all("tr"), 1):
        if len(row.all("td")) >= 3:
            _, rank_cell, track_cell = row.all("td")[:3]
            rank_div = rank_cell.first("div") or Node("none")
            spans = rank_div.all(
                "span", lambda node: node.get("aria-label") == "Current position"
            )
            ranks = [
                _rank(span.text()) for span in spans + rank_div.children("span")
            ] + [None]
            links = track_cell.all(
                "a", lambda node: "open.stream.example/track/" in node.get("href")
            )
            ids = [
                re.sub(r".*/track/([^?]*).*", r"\1", link.get("href"))[:50]
                for link in links
            ]
            names = _parse_spotify_names(track_cell)
            if ranks[0] is not None and names and names[1] and "N/A" not in names:
                yield position, ranks[0], ids[0] if ids else None, *names


def _parse_spotify_names(track_cell):
    title_spans = track_cell.all(
        "span", lambda node: "StyledTruncatedTitle" in node.get("class")
    )
    title_candidates = (
        title_spans + track_cell.all("strong") + track_cell.all("div", Node.text)
    )
    if not title_candidates:
        return None
    title = title_candidates[0].text()
    credit = track_cell.first(
        "div", lambda node: "StyledArtistsTruncatedDiv" in node.get("class")
    )
    if credit:
        artist_nodes = credit.all(
            "", lambda n: n.tag == "a" or n.tag == "span" and not n.first("a")
        )
    else:
        title_parents = [span.parent for span in title_spans]
        title_parents += [
            parent for parent, child in track_cell.walk() if child == title[:100]
        ]
        siblings = title_parents[0].parent.children() if title_parents else []
        artist_nodes = [
            next_node
            for node, next_node in zip(siblings, siblings[1:])
            if node is title_parents[0]
        ]
    return (
        title[:100],
        ", ".join(dict.fromkeys(filter(None, map(Node.text, artist_nodes))))[:100],
    )


_SITE_PARSERS = {
    "billboard": _parse_billboard,
    "bugs": _parse_bugs,
    "genie": _parse_genie,
    "spotify": _parse_spotify,
}
_FIELDS = ("position", "music_rank", "music_id", "music_name", "artist_name")


def page_rows(page):
    """Return a page's chart rows, or None if the page is broken."""
    if page["html"] is None or page["site"] not in _SITE_PARSERS:
        return None
    items = _SITE_PARSERS[page["site"]](_TreeBuilder(page["html"]).root, page)
    rows = [{**page, **dict(zip(_FIELDS, item))} for item in items]
    return None if any(row["music_rank"] is None for row in rows) else rows


def extract_all_rows(pages):
    return [row for page in pages for row in page_rows(page) or []]


def valid_runs(data_dir, site, grain="W"):
    """Yield (run, period, rows) for each run that updates the site's table, oldest first."""
    pages = [
        page
        for page in read_stored_rows(data_dir, "chart_pages")
        if page["site"] == site
    ]
    runs = [
        run for run in read_stored_rows(data_dir, "crawl_runs") if run["site"] == site
    ]
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        day = run["run_date"]
        if site == "genie":
            day = {"W": day - timedelta(day.weekday()), "M": day.replace(day=1)}.get(
                grain, day
            )
        if site == "spotify":
            day -= timedelta(7)
        period = {"chart_id": run["chart_id"], "basedt": f"{day:%Y%m%d}"}
        run_pages = [page for page in pages if page["run_id"] == run["run_id"]]
        rows = [{**row, **period} for row in extract_all_rows(run_pages)]
        is_valid = all(_fits_length_limits(row, site) for row in rows)
        if site == "billboard":
            is_valid &= bool(rows) and run["run_kind"] != "backfill"
        elif site == "genie":
            is_complete = {1, 2} <= {
                page["page_no"] for page in run_pages
            } and None not in map(page_rows, run_pages)
            is_valid &= is_complete and run["grain"] == grain
        elif site == "spotify":
            is_valid &= len(_index_by_key(rows)) == len(rows)
        if is_valid:
            yield run, period, rows


def valid_backfills(data_dir):
    """Yield (run, period, rows) for each valid backfill week, dated the Monday after its Sunday."""
    pages = [
        page
        for page in read_stored_rows(data_dir, "chart_pages")
        if page["site"] == "billboard"
    ]
    for run in read_stored_rows(data_dir, "crawl_runs"):
        start, end = run["run_date"], run["range_end"]
        if (
            run["run_kind"] == "backfill"
            and end
            and (start.weekday(), end.weekday()) == (6, 5)
        ):
            for page_no, day_offset in enumerate(range(0, (end - start).days, 7), 1):
                week_pages = [
                    p
                    for p in pages
                    if (p["run_id"], p["page_no"]) == (run["run_id"], page_no)
                ]
                monday = start + timedelta(day_offset + 1)
                period = {"chart_id": run["chart_id"], "basedt": f"{monday:%Y%m%d}"}
                rows = [{**row, **period} for row in extract_all_rows(week_pages)]
                if all(_fits_length_limits(row, "billboard") for row in rows):
                    yield run, period, rows


def ingest(data_dir, site, grain="W"):
    """Return the site's table after applying its valid runs in order."""
    table = read_stored_rows(data_dir, f"{site}_weekly_chart") if grain == "W" else []
    for _, period, rows in valid_runs(data_dir, site, grain):
        if site == "bugs":
            table += rows
        elif site == "spotify":
            table = list(_index_by_key(table + rows).values())
        else:
            table = [row for row in table if not period.items() <= row.items()] + rows
    return table


def _index_by_key(rows):
    return {
        (r["chart_id"], r["basedt"], r["country_code"], r["music_rank"]): r
        for r in rows
    }


def _fits_length_limits(row, site):
    return (
        len(row["music_id"] or "") <= 50
        and len(row["music_name"]) <= (200 if site == "billboard" else 100)
        and len(row["artist_name"]) <= (200 if site in ("billboard", "genie") else 100)
        and (site != "spotify" or row["country_code"] is not None)
    )
