"""Test the icon job against a naive reference HTML parser. The markup is synthetic."""

import re
from collections import Counter
from hashlib import sha256
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterhouse import cli
from rosterhouse.jobs.icons import store_icons
from rosterhouse.jobs.merge import merge_staged
from rosterhouse.jobs.staging import write_staging_tables
from rosterhouse.operators.captions import extract_captioned_images
from rosterhouse.queries import icons, icons_sql, normalized_sql
from rosterhouse.sources.inputs import InputTables
from tests.builders import clan, make_df, item, member, make_snapshots, write_inputs
from tests.compare import assert_same_rows, rows, run_sql

IMAGE = '<img src="Hog_Rider.png">'
PAGES = {
    '<img data-src="Hog_Rider1" src="x.gif"><p>Level 1-2</p>': (
        0,
        "Hog_Rider1",
        "Level 1-2",
    ),
    '<img><IMG SRC="x.png" ALT="hog_rider"><p>Level <b>3</b></p>': (
        1,
        "x.png",
        "Level 3",
    ),
    '<img alt="Hog_Rider" data-src>level&nbsp;4 &amp; 5': (0, "", "level\xa04 & 5"),
    '<img src="x.png" alt="Hog Rider"><p>Level 3</p>': None,
    f"<h2>In <i>summary</i></h2>{IMAGE}Level 4": None,
    f"<h5>Summary</h5>{IMAGE}Level 4": (0, "Hog_Rider.png", "Level 4"),
    f"{IMAGE}<h2>Summary of Level 4</h2>": None,
    f"{IMAGE}{'<br>' * 9}<p>Level 5</p>": (0, "Hog_Rider.png", "Level 5"),
    f"{IMAGE}{' <br>' * 5}<p>Level 5</p>": None,
    f"{IMAGE}<p>Level</p><p>6</p>Sublevel 1": None,
    f"<div>{IMAGE}<li>Level</div>7": None,
    f"{IMAGE}<![odd]><script>Level 8": (0, "Hog_Rider.png", "Level 8"),
    f"<script>{IMAGE}</script>Level 9": None,
    f"{'<div>' * 20000}{IMAGE}<p>Level 10": (0, "Hog_Rider.png", "Level 10"),
}


class ReferenceHtmlTree(HTMLParser):
    """Parse HTML into nodes in document order, each listing the text fragments it contains."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes, self.open = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.nodes.append({**dict(attrs), "tag": tag, "texts": []})
        if tag not in ("img", "br", "meta"):
            self.open.append(self.nodes[-1])

    def handle_endtag(self, tag):
        matching_indices = [i for i, node in enumerate(self.open) if node["tag"] == tag]
        self.open = self.open[: max(matching_indices, default=None)]

    def handle_comment(self, data):
        self.nodes.append({"tag": None, "texts": [data]})

    def handle_data(self, data):
        self.nodes.append({"tag": None, "texts": []})
        for node in [*self.open, self.nodes[-1]] if data.strip() else []:
            node["texts"].append(data.strip())


def reference_page_images(title: str, html: str) -> list[tuple]:
    nodes, images = [], []
    for node in ReferenceHtmlTree(html).nodes:
        if (
            node["tag"] in ("h1", "h2", "h3", "h4")
            and "summary" in " ".join(node["texts"]).lower()
        ):
            break
        nodes.append(node)
    image_indices = [i for i, node in enumerate(nodes) if node["tag"] == "img"]
    for position, i in enumerate(image_indices):
        url = nodes[i].get("data-src") or nodes[i].get("src") or ""
        following_text = "|".join(
            " ".join(node["texts"]) for node in nodes[i + 1 : i + 11]
        )
        captions = re.findall(r"(?i)\bLevel\s*\d+(?:\s*[-–&]\s*\d+)?\b", following_text)
        url_and_alt = f"{url} {nodes[i].get('alt')}".lower()
        if captions and title.replace(" ", "_").lower() in url_and_alt:
            images.append((title, position, url, captions[0]))
    return images


def reference_slug(name: str) -> str:
    return re.sub(r"\W", "_", name).lower()


def test_extracts_captions_from_handwritten_pages(spark):
    pages = make_df(
        spark, "title string, html string", [("Hog Rider", html) for html in PAGES]
    )
    assert_same_rows(
        rows(extract_captioned_images(pages).drop("title")),
        filter(None, PAGES.values()),
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_captions_match_reference_on_random_markup(spark, rng):
    tokens = [
        IMAGE,
        IMAGE,
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<h3>",
        "</h3>",
        "<br>",
        "<!--x-->",
    ]
    tokens += ["Level", "Level 1", "2", "-", "&amp; 3", " ", "x", "<b>summary</b>"]
    pages = [("Hog Rider", "".join(rng.choices(tokens, k=30))) for _ in range(500)]
    actual = extract_captioned_images(
        make_df(spark, "title string, html string", pages)
    )
    assert_same_rows(
        rows(actual),
        [image for page in pages for image in reference_page_images(*page)],
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_icon_pipeline_matches_reference_end_to_end(request, spark, tables):
    folder = request.getfixturevalue(tables)

    def query_rows(statement: str) -> list[tuple]:
        return rows(run_sql(folder, statement))

    pages = query_rows("FROM wiki_pages WHERE html IS NOT NULL")
    images = [image for page in pages for image in reference_page_images(*page)]
    assert_same_rows(rows(icons.page_images(spark, folder)), images)

    troop_titles = {title for _, _, title, _, _ in query_rows(icons_sql.TROOP_TITLES)}
    manifest = [
        (
            title,
            position,
            level,
            url,
            f"{reference_slug(title)}/{level}/{url.split('/')[-1]}.png",
        )
        for title, position, url, caption in images
        if title in troop_titles and caption.startswith("Level") and "–" not in caption
        for bounds in [[int(number) for number in re.findall("[0-9]+", caption)]]
        for level in range(bounds[0], bounds[-1] + 1)
    ]
    assert_same_rows(rows(icons.icon_manifest(spark, folder)), manifest)

    downloads = dict(query_rows("FROM wiki_images WHERE content IS NOT NULL"))
    url_by_key = {key: url for *_, url, key in sorted(manifest) if url in downloads}
    assert_same_rows(
        rows(icons.icon_store(spark, folder)),
        [
            (k, u, len(downloads[u]), sha256(downloads[u]).hexdigest())
            for k, u in url_by_key.items()
        ],
    )

    slugs = {
        item_id: reference_slug(name)
        for item_id, name, *_ in query_rows(normalized_sql.NORM_ITEM)
    }
    links = {tuple(key.split("/")[:2]): key for key in sorted(url_by_key, reverse=True)}
    camps = [
        (player, item_id, level, links.get((slugs[item_id], str(level))))
        for player, item_id, level, _ in query_rows(normalized_sql.NORM_PLAYER_CAMP)
    ]
    assert any(link for *_, link in camps)
    assert_same_rows(rows(icons.camp_icon_links(spark, folder)), camps)

    link_counts = Counter(link for *_, link in camps)
    published = [
        (key, len(downloads[url]), sha256(downloads[url]).hexdigest(), link_counts[key])
        for key, url in url_by_key.items()
    ]
    unlinked = (None, None, None, link_counts[None])
    assert_same_rows(rows(icons.icon_publish(spark, folder)), [*published, unlinked])


def test_rerun_upserts_icons_and_reports_unfetched_images(spark, lake, tmp_path):
    listing = {
        "listing_id": 1,
        "category": "Category:Heroes",
        "categorymembers": [{"title": "K"}],
    }
    page = {"title": "K", "html": '<img src="K1">Level 1<img src="K2">Level 2'}
    for run, downloads in enumerate(
        [{"K1": b"old", "K2": b"kept"}, {"K1": b"new", "K2": None}]
    ):
        images = [
            {"url": url, "content": content} for url, content in downloads.items()
        ]
        folder = write_inputs(
            tmp_path / str(run),
            wiki_categories=[listing],
            wiki_pages=[page],
            wiki_images=images,
        )
        stored_df = store_icons(InputTables(spark, folder), lake)
    assert rows(stored_df) == [
        ("k/1/K1.png", "K1", b"new"),
        ("k/2/K2.png", "K2", b"kept"),
    ]
    assert rows(lake.report("unfetched_images").read().select("url")) == [("K2",)]


def test_icon_links_resolve_to_files_and_persist_across_merges(spark, lake, tmp_path):
    folder = write_inputs(
        tmp_path / "wiki",
        wiki_categories=[
            {"category": "Category:Heroes", "categorymembers": [{"title": "K"}]}
        ],
        wiki_pages=[{"title": "K", "html": '<img src="K1">Level 1-2'}],
        wiki_images=[{"url": "K1", "content": b"picture"}],
    )
    roster = [clan("#A", 0), member("#A", 0, "#P", heroes=[item("K", 2)])]
    write_staging_tables(make_snapshots(spark, roster), lake)
    merge_staged(lake)
    assert (
        cli.main(
            ["icons", folder, lake.path, "--files", str(tmp_path / "files")], spark
        )
        == 0
    )
    links = rows(lake.warehouse.read("player_camp").select("icon_link"))
    assert (tmp_path / "files" / links[0][0]).read_bytes() == b"picture"
    state = lake.warehouse.state("player_camp")
    merge_staged(lake)
    assert (
        cli.main(
            ["icons", folder, lake.path, "--files", str(tmp_path / "files")], spark
        )
        == 0
    )
    assert rows(lake.warehouse.read("player_camp").select("icon_link")) == links
    assert lake.warehouse.state("player_camp") == state


def test_manifest_handles_level_range_up_to_max_int(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        wiki_categories=[
            {"category": "Category:Heroes", "categorymembers": [{"title": "K"}]}
        ],
        wiki_pages=[{"title": "K", "html": '<img src="K1">Level 0-2147483647'}],
    )
    assert len(icons.icon_manifest(spark, folder).take(3)) == 3
