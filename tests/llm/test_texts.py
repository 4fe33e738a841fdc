"""Main text of pages, tokens of sections, and preference records, on rows built here."""

from __future__ import annotations

import sys
from array import array

from tokenizers import Tokenizer, models

from dnsight.llm.html_text import extract_main_text, main_text
from dnsight.llm.preferences import format_preferences
from dnsight.llm.token_counts import count_section_tokens, token_spans
from dnsight.llm.tokens import WordIds, WordSpans, vocabulary_path

PROSE = "It was the first of the long letters that she had from him, and it is still in the box with the others."
LINKS = "<ul>" + "".join(f'<li><a href="/{w}">{w} and more</a></li>' for w in ("news", "sport", "food")) + "</ul>"


def test_marked_pages_give_the_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>x = "<p>{PROSE}</p>"</script></head>
    <body><header>The site</header><nav>{LINKS}</nav><div class="cookie-notice"><p>{PROSE}</p></div>
    <article><h1>A &amp; B</h1><p>{PROSE}<br>More&nbsp;of   it.<p>Short end.</p><div class="advert">{PROSE}</div></article>
    <section id="comments"><p>{PROSE}</p></section><form>{PROSE}</form><footer>&copy; {PROSE}</footer></body></html>"""
    assert main_text(page) == f"A & B\n{PROSE} More of it.\nShort end."


def test_unmarked_pages_are_decided_by_blocks_and_their_neighbours():
    page = f"<div>{LINKS}</div><div>Top</div>{LINKS}<div>{PROSE} {PROSE}</div><div>So it was.</div><div>{PROSE}</div>{LINKS}<div>End</div>"
    assert main_text(page) == f"{PROSE} {PROSE}\nSo it was.\n{PROSE}"


def test_names_of_wrappers_do_not_drop_the_text_inside():
    article = f"<h1>Title</h1><p>{PROSE}</p>"
    for start, end in (
        ('<div class="has-sidebar"><article>', "</article></div>"),
        ('<article class="post comments-open">', "</article>"),
        ('<form id="page"><div class="search-on"><main>', "</main></div></form>"),
    ):
        assert main_text(f"<nav>{LINKS}</nav>{start}{article}{end}<footer>{PROSE}</footer>") == f"Title\n{PROSE}"
    for names in ("Alpha Beta", "Alpha Beta Gamma Delta " * 6):
        assert main_text(f'<div class="ad">{PROSE}</div><article>{names}</article>') == names.strip()
    for wrapper in ('form action="/"', 'div class="has-sidebar"'):
        tag = wrapper.split()[0]
        for text in (f"<p>{PROSE} {PROSE}</p><p>{PROSE}</p>", f"<p>{PROSE}</p><p>{PROSE}</p>"):
            page = f'<{wrapper}>{LINKS}{text}<div class="cookie">{PROSE[:80]}</div></{tag}><footer>{PROSE} {PROSE}</footer>'
            assert main_text(page) == text[3:-4].replace("</p><p>", "\n")


LONG_PROSE = " ".join([PROSE] * 4)


def test_long_adverts_notices_sidebars_and_comments_are_left_out():
    article = f"<h1>Title</h1><p>{LONG_PROSE}</p>"
    wrappers = (
        '<div class="cookie-notice">{}</div>', '<div class="ad">{}</div>', '<div id="sidebar"><p>{}</p></div>', "<aside>{}</aside>",
        '<section id="comments"><article class="comment">{}</article></section>', '<article class="comment-body" id="comment-7">{}</article>',
        '<div class="post-comments"><article>{}</article></div>', '<div class="related"><article><p>{}</p></article></div>',
    )
    for wrapper in wrappers:
        extra = wrapper.format(LONG_PROSE.upper())
        for page in (f"<article>{article}</article>{extra}", f"{extra}<main>{article}</main>", f"<main><article>{article}</article>{extra}</main>"):
            if "related" not in wrapper or "<article><h1>" in page:
                assert main_text(page) == f"Title\n{LONG_PROSE}", page[:80]
        if "related" not in wrapper:
            assert main_text(f"<p>{LONG_PROSE}</p>{extra}") == LONG_PROSE, wrapper


def test_text_inside_one_large_wrapper_is_kept():
    deep = '<div class="widget">' * 3000 + "{}" + "</div>" * 3000
    for wrapper in ("<form>{}</form>", '<div class="search"><div class="widget">{}</div></div>', deep):
        page = wrapper.format(f"<p>{LONG_PROSE}</p><p>{PROSE}</p>")
        assert main_text(f"<div>{LINKS}</div>{page}<footer>{LONG_PROSE}</footer>") == f"{LONG_PROSE}\n{PROSE}"


def test_sentences_full_of_links_belong_to_an_article():
    sentence = 'The <a href="/a">capital of the province</a> lies on the <a href="/b">northern river</a> near <a href="/c">the old harbour</a>.'
    page = f"<article><h1>Title</h1><p>{PROSE}</p><p>{sentence}</p>{LINKS}<p>{PROSE}</p></article>"
    plain = "The capital of the province lies on the northern river near the old harbour."
    assert main_text(page) == f"Title\n{PROSE}\n{plain}\n{PROSE}"


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "v", f"<p>{PROSE}<p", "x"), (3, "w", "<<>&#x0;</b></p>" * 50, "x"), (3, "w", PROSE * 9000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r["page_id"], r["url"], len(r["text"])) for r in extract_main_text(pages).collect()}
    assert {(1, "u", 0), (2, None, 0), (None, "v", len(PROSE)), (3, "w", len(PROSE) * 9000)} <= got
    assert extract_main_text(pages.limit(0)).collect() == []


def test_section_tokens_add_up_to_the_documents(spark):
    texts = ["One line.\nAnother, longer line\n\nlast", "", None, "wordwordword" * 3000 + "\n x", "naïve\ncafé ÉTÉ"]
    documents = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, name string")
    got = count_section_tokens(documents).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(None))
    for i, text in enumerate(texts):
        rows = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["section"])
        assert [(text or "")[r["start"] : r["end"]] for r in rows] == (text or "").split("\n")
        assert sum(r["n_tokens"] for r in rows) == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for r in rows:  # a line end always parts two tokens
            assert r["n_tokens"] == len(tokenizer.encode(text[r["start"] : r["end"]], add_special_tokens=False).ids if text else ())


def test_every_letter_has_the_ids_of_the_tokenizer():
    """Each letter of Unicode alone, before marks, and inside a word in upper and lower case."""
    words, tokenizer = WordIds(vocabulary_path(None)), Tokenizer.from_file(vocabulary_path(None))
    letters = [chr(i) for i in range(sys.maxunicode + 1) if chr(i).isalpha()]
    for form in ("{}", "{}.", "A{}n-,", "{}S{}"):
        for at in range(0, len(letters), 20_000):
            texts = [form.format(letter, letter) for letter in letters[at : at + 20_000]]
            expected = tokenizer.encode_batch(texts, add_special_tokens=False)
            wrong = [t for t, e in zip(texts, expected) if words.ids(t) != array("I", e.ids).tobytes()]
            assert not wrong, wrong[:20]


def test_a_vocabulary_that_joins_words_encodes_whole_texts(tmp_path):
    path = str(tmp_path / "joining.json")
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(path)
    assert WordIds(path).count("a bb") == 2
    starts, ends = token_spans("a bb", WordSpans(path))
    assert (starts.tolist(), ends.tolist()) == ([0, 3], [3, 4])


def test_tokens_across_a_boundary_go_to_the_larger_part(spark):
    text = "alpha beta"
    sections = {
        1: [("a", 0, 1), ("b", 1, 10)],  # most of alpha lies in b
        2: [("b", 3, 10), ("a", 0, 3), (None, None, 4)],
        3: [("only", 6, 10)],  # alpha lies before every section
        4: [],
        5: None,
    }
    kind = "doc_id long, text string, sections array<struct<name:string,start:long,end:long>>"
    documents = spark.createDataFrame([(i, text, s) for i, s in sections.items()], kind)
    got = {(r["doc_id"], r["name"]): r["n_tokens"] for r in count_section_tokens(documents).collect()}
    assert got == {(1, "a"): 0, (1, "b"): 2, (2, "a"): 1, (2, "b"): 1, (3, "only"): 2, (4, None): 2, (5, None): 2}


def test_preferences_share_the_longest_common_start(spark):
    # These chat turns are made up for the test.
    start = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    pairs = {
        1: (start + [("assistant", "Because."), ("user", "Oh")], start + [("assistant", "No idea.")]),
        2: (start, start),
        3: ([("user", "a")], [("user", "b")]),
        4: ([(None, None)], []),
    }
    rows = [
        (pair, side, at, role, text, "x")
        for pair, sides in pairs.items()
        for side, turns in zip(("chosen", "rejected"), sides)
        for at, (role, text) in enumerate(turns)
    ]
    rows += rows[:2] + [(9, "other", 0, "user", "ignored", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt string")
    out = {r["pair_id"]: r for r in format_preferences(turns).collect()}
    said = lambda turns: "".join(f"<|{role or 'user'}|>\n{text or ''}<|end|>\n" for role, text in turns)
    for pair, sides in pairs.items():
        r, shared = out.pop(pair), {1: 3, 2: 3, 3: 0, 4: 0}[pair]
        assert (r["prompt"], r["prompt_turns"]) == (said(sides[0][:shared]), shared)
        for name, turns in zip(("chosen", "rejected"), sides):
            assert r[name] == said(turns[shared:])
            learned = [r[name][m["start"] : m["end"]] for m in r[f"{name}_mask"]]
            assert learned == [f"{text}<|end|>" for role, text in turns[shared:] if role == "assistant"]
    assert not out
