"""Tests for link extraction from crawled pages and the source manifest. All URLs are fictional."""

import html
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from gridledger.periods import YearRange
from gridledger.plans.acquisition import run_acquisition
from gridledger.queries import files as queries
from gridledger.sources.anchors import extract_anchors, resolve_url
from gridledger.sources.discovery import (
    find_document_links,
    find_period_links,
    build_source_manifest,
)
from tests.builders import make_df, raw
from tests.support import collect_sorted_rows

SITE = "https://portal.example"
TITLE = "Electricity sector emissions and generation"


def anchors_of(spark, *markups):
    pages = [{"url": f"{SITE}/a/b?x=1", "html": markup} for markup in markups]
    return extract_anchors(raw(spark, "portal_pages", *pages))


def reference_anchors(page: dict) -> list[tuple[str, str, str]]:
    """Extract anchors from a well-formed page using only regular expressions."""
    markup = re.sub(r"(?is)<!--.*?-->|<(script|style).*?</\1>", "", page["html"] or "")
    anchors = []
    for attributes, inner_html in re.findall(
        r'(?is)<a((?:\s(?:"[^"]*"|[^">])*)?)>(.*?)</a>', markup
    ):
        if href_match := re.search(
            r"""(?i)\shref=(?:"([^"]*)"|'([^']*)'|(\S*))""", attributes
        ):
            href = html.unescape("".join(href_match.groups(""))).strip()
            text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
            anchors.append((href, urljoin(page["url"], href), text))
    return anchors


def reference_periods(page: dict) -> dict[str, str]:
    pattern = re.compile(rf"(?i){TITLE}(?: data)? ([0-9]{{4}})[^0-9]+([0-9]{{2}})")
    matches = [
        (pattern.search(text), link)
        for href, link, text in reference_anchors(page)
        if href
    ]
    return {"-".join(match.groups()): link for match, link in matches if match}


def reference_document(page: dict) -> tuple[str | None, str | None]:
    candidates = [
        (link, extension)
        for keyword, extension in (("xls", ".xlsx"), ("csv", ".csv"))
        for href, link, text in reference_anchors(page)
        if "/document/" in href and keyword in text.lower()
    ]
    return candidates[-1] if candidates else (None, None)


@pytest.fixture(scope="module")
def pages(data_dir):
    table = pq.read_table(f"{data_dir}/portal_pages.parquet")
    sorted_pages = table.sort_by(
        [("fetched_at", "ascending"), ("page_id", "ascending")]
    )
    return [page for page in sorted_pages.to_pylist() if page["http_status"] == 200]


@pytest.mark.parametrize(
    ("href", "link"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("./g", "http://a/b/c/g"),
        ("g/", "http://a/b/c/g/"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("g;x?y#s", "http://a/b/c/g;x?y#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("..", "http://a/b/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("/../g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("#", "http://a/b/c/d;p?q#"),
        ("?", "http://a/b/c/d;p?"),
        ("g//h", "http://a/b/c/g//h"),
        ("https://z/x/../y", "https://z/y"),
    ],
)
def test_resolve_url_follows_rfc_3986(href, link):
    assert resolve_url("http://a/b/c/d;p?q", href) == link


def test_extract_anchors_handles_markup_variants(spark):
    markup = (
        '<a name="top">no link</a><!-- <a href="/comment">x</a> -->'
        "<script>'<a href=\"/script\">x</a>'</script>"
        '<A HREF=" ../up?a=1&amp;b=2 " title="a > b">Table<i>csv</i>&nbsp;1 < 2</A>'
        "<a href=plain><style>b {}</style><img src=x></a><a href>\n Again </a>"
    )
    assert collect_sorted_rows(anchors_of(spark, markup, None, "").drop("page_id")) == [
        (1, "../up?a=1&b=2", f"{SITE}/up?a=1&b=2", "Table csv 1 < 2"),
        (2, "plain", f"{SITE}/a/plain", ""),
        (3, "", f"{SITE}/a/b?x=1", "Again"),
    ]


def test_links_after_malformed_markup_are_extracted(spark):
    # This markup is corrupted on purpose for the test.
    malformed = [
        "<![nonsense]>",
        "<![ 9 >",
        f"&#{'9' * 5000};",
        "<a href='//[bad'>x</a>",
        "</></a>",
    ]
    anchors = anchors_of(
        spark, *[f"{markup}<a href='/next'>Next</a>" for markup in malformed]
    )
    assert anchors.filter(f"link = '{SITE}/next'").count() == len(malformed)


def test_numeric_html_entities_are_validated_by_value_not_length(spark):
    entities = [f"&#{'0' * 5000}65;", f"&#x{'0' * 5000}42;", "&#00;", "&#100000065;"]
    anchors = anchors_of(spark, f"<a href='/'>{''.join(entities)}</a>")
    assert collect_sorted_rows(anchors, "anchor_text") == [
        ("AB" + "\N{REPLACEMENT CHARACTER}" * 2,)
    ]


def test_manifest_lists_a_measures_file_for_each_of_many_states(spark):
    states = [{"state": f"S{number}", "state_number": number} for number in range(1500)]
    manifest = build_source_manifest(
        raw(spark, "portals", {"measures_base_url": SITE}),
        raw(spark, "portal_pages"),
        raw(spark, "source_files"),
        raw(spark, "state_codes", *states),
    )
    assert (
        manifest.filter("dataset = 'measures'").select("url").distinct().count() == 1500
    )


def test_find_period_links_keeps_last_link_per_period(spark):
    text_by_href = {
        "/old": f"{TITLE} data 2014–15",
        "/new": f"See {TITLE.upper()} 2014 to 15",
        "/long": f"{TITLE} 2014-2015",
        "": f"{TITLE} 2016-17",
        "/other": "Generation 2017-18",
    }
    markup = "".join(
        f'<a href="{href}">{text}</a>' for href, text in text_by_href.items()
    )
    assert collect_sorted_rows(find_period_links(anchors_of(spark, markup))) == [
        (1, "2014-15", f"{SITE}/new"),
        (1, "2014-20", f"{SITE}/long"),
    ]


def test_find_document_links_prefers_csv_over_later_workbook(spark):
    both = '<a href="/document/1">CSV</a><a href="/document/2">csv</a><a href="/document/3">XLS</a>'
    only_workbook = '<a href="/document/4.csv">XLSX</a><a href="/Document/5">CSV</a>'
    assert collect_sorted_rows(
        find_document_links(anchors_of(spark, both, only_workbook, "<p>"))
    ) == [
        (1, f"{SITE}/document/2", ".csv"),
        (2, f"{SITE}/document/4.csv", ".xlsx"),
    ]


def test_page_queries_match_reference(spark, data_dir, pages):
    assert collect_sorted_rows(queries.page_anchors(spark, data_dir)) == sorted(
        (page["page_id"], pos, *anchor)
        for page in pages
        for pos, anchor in enumerate(reference_anchors(page), start=1)
    )
    assert collect_sorted_rows(queries.period_page_index(spark, data_dir)) == sorted(
        (page["page_id"], *entry)
        for page in pages
        for entry in reference_periods(page).items()
    )
    assert collect_sorted_rows(queries.document_link_pick(spark, data_dir)) == sorted(
        (
            page["page_id"],
            page["url"],
            *reference_document(page),
            any(reference_document(page)),
        )
        for page in pages
    )


def test_manifest_matches_reference_crawl_of_latest_pages(spark, data_dir, pages):
    latest_by_url = {page["url"]: page for page in pages}
    expected = []
    for portal in pq.read_table(f"{data_dir}/portals.parquet").to_pylist():
        links = reference_periods(
            latest_by_url.get(portal["index_url"], {"html": None})
        )
        for period in (f"20{year}-{year + 1}" for year in range(14, 24)):
            url, _ = reference_document(
                latest_by_url.get(links.get(period), {"html": None})
            )
            expected.append((portal["portal_id"], period, url))
    manifest = queries.acquire_sources(spark, data_dir).filter("dataset = 'facilities'")
    assert set(collect_sorted_rows(manifest, "portal_id", "item", "url")) == set(
        expected
    )


def test_acquisition_reports_missing_sources_and_queues_only_absent_files(
    spark, workspace
):
    index_html = "".join(
        f'<a href="/{year}">{TITLE} 20{year}-{year + 1}</a>' for year in range(14, 18)
    )
    crawled_pages = raw(
        spark,
        "portal_pages",
        {"url": SITE, "html": "superseded"},
        {"url": SITE, "html": index_html},
        {"url": SITE, "html": "a later failure", "http_status": 500},
        {"url": f"{SITE}/14", "html": '<a href="/document/a">CSV</a>'},
        {"url": f"{SITE}/15", "html": '<a href="/document/b">XLSX</a>'},
        {"url": f"{SITE}/16", "html": None},
    )
    portal = {
        "index_url": SITE,
        "register_url": f"{SITE}/r",
        "measures_base_url": f"{SITE}/m",
    }
    landed_files = raw(
        spark,
        "source_files",
        {"file_name": "nger_electricity_2014-15.csv", "file_bytes": b"x"},
        {"file_name": "nger_electricity_2014-15.csv", "file_bytes": b"y"},
        {"file_name": "abs_ste_4_sa.csv", "file_bytes": b""},
        {
            "file_name": "nger_electricity_2015-16.xlsx",
            "file_bytes": b"x",
            "portal_id": 2,
        },
    )
    states = make_df(spark, "state string, state_number int", [("SA", 4)])

    manifest = run_acquisition(
        workspace,
        raw(spark, "portals", portal),
        crawled_pages,
        landed_files,
        states,
        YearRange(2014, 2019),
    )
    assert collect_sorted_rows(manifest, "item", "url", "file_name", "status") == [
        ("2014-15", f"{SITE}/document/a", "nger_electricity_2014-15.csv", "present"),
        ("2015-16", f"{SITE}/document/b", "nger_electricity_2015-16.xlsx", "to_fetch"),
        ("2016-17", None, None, "no_document_link"),
        ("2017-18", None, None, "no_period_page"),
        ("2018-19", None, None, "no_period_page"),
        ("SA", f"{SITE}/m/STE_4.csv", "abs_ste_4_sa.csv", "to_fetch"),
        (
            "register",
            f"{SITE}/r",
            "cer_historical_accredited_power_stations.csv",
            "to_fetch",
        ),
    ]
    fetch_list = workspace.table("fetch_list").read()
    assert collect_sorted_rows(fetch_list, "item") == [
        ("2015-16",),
        ("SA",),
        ("register",),
    ]
    assert workspace.table("missing_sources").read().count() == 3
