"""HTML builders for each site's chart pages. All pages, URLs and names are synthetic test data."""

from datetime import date, timedelta

from tests.support import NOON

_DECOY_HTML = (
    "<!DOCTYPE html><html><head><meta charset=utf-8>"
    "<script>row = \"<tr><td class='number'>0</td></tr>\"; if (a < b) {}</script></head><body>"
    '<!-- <div class="o-chart-results-list-row-container">old</div> --><nav><br></nav>'
)
TRACK_URL_PREFIX = "https://open.stream.example/track/"

# Synthetic HTML with a numeric character reference too long to parse as an integer.
UNPARSABLE_HTML = f"<p>&#{'9' * 5000};</p>"


def billboard_item(rank, title, artist):
    artist_html = f'<span class="c-label a-no-trucate a-font-primary-s">{artist}</span>'
    return (
        '<div class="o-chart-results-list-row-container"><img src="/x.png" title="a > b">'
        f"<span class='a-font-primary-bold-l  c-label'>\n\t{rank}\n</span>"
        f'<h3 class="c-title big">{title}</h3>{"" if artist is None else artist_html}</div>'
    )


def billboard_page(*items):
    return (
        f"{_DECOY_HTML}<h3 class=c-title>This week</h3>{''.join(items)}</body></html>"
    )


def bugs_item(rank, title, artist, onclick="bugs.music.listen(&#39;77&#39;,true);"):
    onclick_attr = "" if onclick is None else f' onclick="{onclick}"'
    artist_html = "" if artist is None else f"<a>{artist}</a> <a>Second Artist</a>"
    return (
        f'<tr rowtype=track><td><div class="ranking"><p><strong>-</strong></p><strong>{rank}'
        f'</strong></div></td><th><p class="title"><a{onclick_attr}>{title}</a></p></th>'
        f'<td><p class="artist">{artist_html}</p></td></tr>'
    )


def bugs_page(*items):
    albums_html = f'<table class="list albumList"><tbody>{bugs_item(1, "Album", "Ann")}</tbody></table>'
    tracks_html = f"<thead><tr><th>#</th></tr></thead><tbody>{''.join(items)}</tbody>"
    return f'{_DECOY_HTML}{albums_html}<table class="trackList list">{tracks_html}</table></body></html>'


def genie_item(rank, title, artist, songid="55"):
    artist_html = "" if artist is None else f'<a class="artist ellipsis">{artist}</a>'
    return (
        f'<tr class="list"{"" if songid is None else f" songid={songid}"}><td><input></td>'
        f'<td class="number">{rank}\n <span class="rank"><span>3</span>up</span></td>'
        f'<td class="info"><a class="albumtitle">Album</a><a class="title">{title}</a>{artist_html}'
        "</td></tr>"
    )


def genie_page(*items, date_field='<input type="hidden" id="inc_date">'):
    promo_html = (
        '<div><table><tbody><tr><td class="number">0</td></tr></tbody></table></div>'
    )
    songs_html = f"<div><table><tbody>{''.join(items)}</tbody></table></div>"
    body_html = f"<h2>Chart</h2><div></div><div>{date_field}</div><div>{promo_html}</div><div>{songs_html}</div>"
    return f'{_DECOY_HTML}<div id="body-content">{body_html}</div></body></html>'


def spotify_row(position_html, track_html):
    return f"<tr><td></td><td><div>{position_html}</div></td><td>{track_html}</td><td>More</td></tr>"


def spotify_title(title):
    return f'<div><span class="x__StyledTruncatedTitle-1 k">{title}</span></div>'


def spotify_credit(names):
    return f'<div class="x__StyledArtistsTruncatedDiv-2 k">{names}</div>'


def spotify_item(rank, title, artist, href=f"{TRACK_URL_PREFIX}abc?si=1&amp;from=list"):
    artist_html = spotify_credit("" if artist is None else f"<a>{artist}</a>")
    return spotify_row(
        f'<span>0</span><span aria-label="Current position">{rank}</span>',
        f'<a href="{href}"><img></a>{spotify_title(title)}{artist_html}',
    )


def spotify_page(*items):
    table_html = f"<table><thead><tr><th>#</th></tr></thead><tbody>{''.join(items)}</tbody></table>"
    return (
        f'{_DECOY_HTML}<div data-testid="charts-table">{table_html}</div></body></html>'
    )


_RENDERERS = {
    "billboard": (billboard_page, billboard_item),
    "bugs": (bugs_page, bugs_item),
    "genie": (genie_page, genie_item),
    "spotify": (spotify_page, spotify_item),
}


def render_page(site, songs):
    """Render a chart page for `site` from the (rank, title, artist) tuples in `songs`."""
    page_renderer, item_renderer = _RENDERERS[site]
    return page_renderer(*(item_renderer(*song) for song in songs))


def page(
    page_id, site, html, run_id=1, country_code=None, page_no=1, status=200, minute=1
):
    return {
        "page_id": page_id,
        "run_id": run_id,
        "site": site,
        "country_code": country_code,
        "page_no": page_no,
        "fetched_at": NOON + timedelta(minutes=minute),
        "http_status": status,
        "html": html,
    }


def run(
    run_id,
    site,
    day=date(2025, 6, 2),
    kind="manual",
    grain="W",
    end=None,
    minute=0,
    chart=1,
):
    return {
        "run_id": run_id,
        "site": site,
        "chart_id": chart,
        "run_kind": kind,
        "run_date": day,
        "range_end": end,
        "grain": grain,
        "started_at": NOON + timedelta(minutes=minute),
    }
