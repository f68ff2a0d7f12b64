"""Field extraction rules on small hand-made pages (made-up markup)."""

from tidewater.operators.html_fields import extract_fields


def test_all_fields():
    html = ("<html><body><h1>Titul <b>velký</b> &amp; dobrý</h1>"
            "<p>První <b>tučně</b></p><p>Druhý</p>"
            "<img src=a><img src=b>"
            "<a class='b x' href='/c1'>Sport</a><a class='b'>Domácí</a><a class='b'>Sport</a>"
            "<span class='time-date' content='2022-01-01T10:00:00+01:00'></span>"
            "<span class='time-date' content='ignored'></span>"
            "<li class='community-discusion'><span>(12 komentářů)</span></li>"
            "<a class='art-link' href='https://x.test/1?a=1&amp;b=2'>x</a>"
            "<a class='art-link' href='https://x.test/1?a=1&amp;b=2'>again</a>"
            "<a class='art-link' href='rel/2'>y</a>"
            "</body></html>")
    f = extract_fields(html)
    assert f["title"] == "Titul velký & dobrý"
    assert f["text"] == "První tučně\nDruhý\n"
    assert f["img_count"] == 2
    assert f["categories"] == ["Sport", "Domácí", "Sport"]
    assert f["date"] == "2022-01-01T10:00:00+01:00"
    assert f["comments_num"] == 12
    assert f["links"] == ["https://x.test/1?a=1&b=2", "rel/2"]


def test_missing_parts():
    f = extract_fields("<html><body><div>no heading</div></body></html>")
    assert f["title"] is None
    assert f["text"] == ""
    assert f["date"] == "NULL"
    assert f["comments_num"] == 0
    assert f["categories"] == [] and f["links"] == []


def test_empty_h1_and_date_without_content():
    f = extract_fields("<h1></h1><span class='time-date'>today</span>")
    assert f["title"] == ""
    assert f["date"] is None


def test_unclosed_paragraphs_and_script():
    html = ("<script>var s='</p>';</script><style>p{}</style>"
            "<div><p>one<p>two <i>it</i></div><p>three</p><script>x</script>")
    assert extract_fields(html)["text"] == "one\ntwo it\nthree\n"


def test_malformed_comment_count():
    html = "<li class='community-discusion'><span>(many comments)</span></li>"
    assert extract_fields(html)["comments_num"] is None


def test_none_page():
    assert extract_fields(None)["title"] is None


def test_category_links_inside_each_other():
    page = "<a class='b'>X<a class='b'>Y</a><a class='b'>Z</a>"
    assert extract_fields(page)["categories"] == ["XYZ", "Y", "Z"]
