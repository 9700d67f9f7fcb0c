"""Tests for extracting and resolving image links. All markup, valid or malformed, is synthetic."""

from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest

from skyledger import schemas
from skyledger.operators.links import LinkRule, harvest_links, page_images, resolve_urls
from tests.networks import START

IMAGE_SOURCE_CASES = {
    """<IMG SRC='a'><img src="b"><img src=c><img\nsrc = "d"/>""": ["a", "b", "c", "d"],
    "<img src=a/><img/src=b><img alt=''src=c>": ["a/", "b", "c"],
    """<img alt="a>b src=x" src='it"s'>""": ['it"s'],
    """<img alt=it's src=a"b>""": ['a"b'],
    '<img src="a" src="b"><img src src="c"><img src=><img src=" d ">': [
        "a",
        "",
        "",
        " d ",
    ],
    '<img data-src="a" srcset="b"><imgs src="c"><input src="d"></img src="e">': [],
    '<a title="<img src=a>"><!-- <img src=b> --><img src=c>': ["c"],
    "<!--><img src=a><!---><img src=b><!-- --!><img src=c><!-- <img src=d>": [
        "a",
        "b",
        "c",
    ],
    "<script>'<img src=a></scripts>'</SCRIPT ><style><img src=b></style><img src=c>": [
        "c"
    ],
    '<script id="</script>"><img src=a></script><scripted><img src=b>': ["b"],
    "<title><img src=a></title><textarea><img src=b></textarea><script><img src=c>": [],
    "<!DOCTYPE html><?x <img src=a>1 < 2 <<img src=b>": ["b"],
    '<img src=a><img src="b><img src=c>': ["a"],
    "<img src=a": [],
    "<svg><title/></svg><img src=a.png>": ["a.png"],
    "<svg><svg></svg><style a='>'/><script/><title>t</title><img src=a><title/><img src=b>": [
        "a"
    ],
    "<math><![CDATA[><img src=a>]]><style><img src=b></style></math><img src=c>": ["c"],
    "<svg/><title/><img src=a></title><svg></svg><title/><img src=b>": [],
    "<script><!--<script></script><img src=in.png>--></script><img src=a>": ["a"],
    "<script><!--</script><img src=a><script><!--<script>--></script><img src=b>": [
        "a",
        "b",
    ],
    "<script><!--><script></script><img src=a>": ["a"],
    '<img src="&amp;&#233;&#xE9;&eacute;&sol;&#128;&amp;amp;">': ["&ééé/€&amp;"],
    '<img src="?a&copy=1&copy1&copy.&nope;&#;&">': ["?a&copy=1&copy1©.&nope;&#;&"],
    '<img src="&#0;&#xD800;&#99999999999;&#x1F326">': ["\ufffd\ufffd\ufffd\U0001f326"],
    '<img src="&#xFEFF;&#00000000065;&#x110000;&#x81;&#x;&#x0">': [
        "\ufeffA\ufffd\x81&#x;\ufffd"
    ],
    "": [],
    None: [],
}

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http://a/b/c/g",
}
URL_RESOLUTION_CASES = {
    **{("http://a/b/c/d;p?q", link): url for link, url in RFC_EXAMPLES.items()},
    ("HTTPS://Host", "É %20.JPG"): "HTTPS://Host/É %20.JPG",
    ("http://a/b/#x/y", "c//d/../e"): "http://a/b/c//e",
    ("http://a/b", "https://c/d/../e"): "https://c/e",
    ("http://a/b", "//[::1]/c"): "http://[::1]/c",
    ("http://a/b", "/c[1.jpg"): "http://a/c[1.jpg",
    ("http://a/b", "http://[cdn/c"): None,
    ("http://a/b", "http://[[::1]/a.jpg"): None,
    ("http://a/b", "http://[a]]/a.jpg"): None,
    ("http://a/b", "http://]a[/a.jpg"): None,
    ("http://a/b", "http://u[x@host/a.jpg"): "http://u[x@host/a.jpg",
    ("https://a/b/", "HTTPS:c.jpg"): "https://a/b/c.jpg",
    ("https://a/b/", "HTTPS://c/d"): "HTTPS://c/d",
    ("https://a/b/", "\x00\n /c .jpg "): "https://a/c .jpg ",
    ("a/b", "c"): None,
}


def make_page(html, run_id=1, rank=0, status=200):
    return run_id, rank, 1, START, "https://wx.example/area/page.html", status, html


@pytest.fixture(scope="module")
def found(frame):
    pages = frame(
        [make_page(html, run_id) for run_id, html in enumerate(IMAGE_SOURCE_CASES)],
        schemas.PAGES_SCHEMA,
    )
    rows = page_images(pages).orderBy("img_pos").collect()
    return {
        html: [r.src for r in rows if r.run_id == run_id]
        for run_id, html in enumerate(IMAGE_SOURCE_CASES)
    }


@pytest.mark.parametrize("html", IMAGE_SOURCE_CASES)
def test_image_extraction_follows_html_parsing_rules(html, found):
    assert found[html] == IMAGE_SOURCE_CASES[html]


def test_handles_svg_and_mathml_nested_to_any_depth(frame):
    cases = []
    for depth in (2, 4, 5, 6, 11, 5000):
        open_tags = "<svg>" + "<MATH>" * (depth - 1)
        inner_close_tags = "</math>" * (depth - 1)
        ignored_markup = "<svg/><!--</svg>--><g a='</svg>'><![CDATA[><svg>]]><style></svg></style>é😀"
        svg = f"{open_tags}{ignored_markup}{inner_close_tags}<title/></svg>"
        cases += [
            (f"<img src=a>{svg}<img src=b><{svg}{svg}<img src=c>", ["a", "b", "c"]),
            (f"{svg}<title/><img src=a></title><img src=b>", ["b"]),
            (f"{open_tags}<title/><img src=a><title/><img src=b>", ["a"]),
            (
                f"<!--{open_tags}--><title>{open_tags}<img src=a></title><img src=b>{open_tags}",
                ["b"],
            ),
        ]
    pages = frame(
        [make_page(html, run_id) for run_id, (html, _) in enumerate(cases)],
        schemas.PAGES_SCHEMA,
    )
    rows = page_images(pages).orderBy("img_pos").collect()
    sources = [
        [row.src for row in rows if row.run_id == run_id]
        for run_id in range(len(cases))
    ]
    assert sources == [expected for _, expected in cases]


def test_every_named_entity_is_decoded(frame):
    html = '<img src="{}">'.format("".join(f"&{name} " for name in html5))
    assert page_images(
        frame([make_page(html)], schemas.PAGES_SCHEMA)
    ).first().src.split(" ")[:-1] == list(html5.values())


def test_large_adversarial_page_is_fully_scanned(frame):
    html = "<a " + "b=c " * 100_000 + "><script>" + "</scrip<!-" * 100_000 + "</script>"
    html += "<svg>" + "<title/>t<svg>" * 100_000 + "<img src=x>"
    assert [
        row.src
        for row in page_images(frame([make_page(html)], schemas.PAGES_SCHEMA)).collect()
    ] == ["x"]


def test_url_resolution_follows_rfc_3986(frame):
    rows = resolve_urls(
        frame(list(URL_RESOLUTION_CASES), "url string, src string")
    ).collect()
    assert {(row.page_url, row.src): row.url for row in rows} == URL_RESOLUTION_CASES


class ImageCollector(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.sources = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "img":
            self.sources += [value or "" for name, value in attrs if name == "src"][:1]


def test_images_and_urls_match_standard_library(larger_sample):
    pages = larger_sample.pages()
    expected = {
        (row.run_id, row.page_rank, position, src)
        for row in pages.collect()
        for position, src in enumerate(ImageCollector(row.html).sources)
    }
    images = page_images(pages).select("run_id", "page_rank", "img_pos", "src")
    assert set(images.collect()) == expected
    for link in harvest_links(pages).filter("url IS NOT NULL").collect():
        assert link.url == urljoin(link.page_url, link.src)


def test_link_rules_apply_per_page_and_failed_page_drops_run(frame):
    sources = [
        "IDY1.PNG",
        "idy2.png",
        "/IDY/3.png",
        "IDY4.png?v=1",
        "5.JPG",
        "5.JPG",
        "6.jpeg",
    ]
    html = "<base href='/other/'>" + "".join(f"<img src={src}>" for src in sources)
    pages = frame(
        [
            make_page(html, 1, 0),
            make_page(html, 1, 1),
            make_page(html, 2, 0),
            make_page(html, 2, 1, 304),
        ],
        schemas.PAGES_SCHEMA,
    )
    assert sorted(
        harvest_links(pages).select("run_id", "link_no", "url").collect()
    ) == [
        (1, 1, "https://wx.example/area/IDY1.PNG"),
        (1, 2, "https://wx.example/area/5.JPG"),
        (1, 3, "https://wx.example/area/5.JPG"),
    ]
    assert harvest_links(pages, (LinkRule(1, ".jpeg"),)).select("src").collect() == [
        ("6.jpeg",)
    ]
