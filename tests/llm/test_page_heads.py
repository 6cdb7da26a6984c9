"""Pages that leave out optional tags keep their text. All pages are made up for the tests."""

import pytest

from tablewright.llm.page_text import extract_pages, page_blocks

HEAD = "<meta charset='utf-8'><title>A title</title><style>p {}</style><script>if (a < b) c('<p>no</p>')</script>"
BODY = "<p>First words.</p><p>More words.</p>"


@pytest.mark.parametrize("page", [
    f"<html><head>{HEAD}</head><body>{BODY}</body></html>", f"<html><head>{HEAD}<body>{BODY}", f"<html><head>{HEAD}{BODY}", f"<html>{HEAD}<body>{BODY}",
    f"{HEAD}{BODY}", BODY, f"<head>{HEAD}</head>{BODY}", f"<head>{BODY}",
])
def test_optional_tags(page):
    assert [text for _, text, _ in page_blocks(page)] == ["First words.", "More words."]


def test_text_right_after_the_head_counts():
    assert [text for _, text, _ in page_blocks(f"<head>{HEAD} Bare text <p>and more")] == ["Bare text", "and more"]


def test_own_columns_give_way_to_results(spark):
    article = "<article>" + "<p>These are some plain words of an article, with a full stop.</p>" * 3 + "</article>"
    pages = spark.createDataFrame([(1, f"<head>{HEAD}<body>{article}", "own", "kept")], "page_id int, html string, text string, note string")
    row = extract_pages(pages).first()
    assert row.note == "kept" and row.text.count("plain words") == 3 and row.n_chars == len(row.text)
