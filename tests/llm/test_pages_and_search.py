import hashlib

import numpy as np
import zstandard

from tessera.llm.quoted_threads import link_replies
from tessera.llm.url_templates import filter_urls, page_labels
from tessera.llm.vector_search import search_group, top_k
from tessera.llm.warc import parse_records, read_bundles, seek_table, shared_folder, warc_record, write_bundles


def test_archives_return_every_payload(spark, tmp_path):
    long, other = "é" * 700, "x" * 1000
    rows = [(1, "http://a/", long), (2, None, long), (3, "u", long), (4, "u\nv", other), (5, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (None, "u", long), (3, "u", long), (9, "u", "a\r\n\r\nWARC/1.1\r\n" * 200)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, frame int")
    index = write_bundles(pages.repartition(3), str(tmp_path)).collect()
    found = read_bundles(spark, f"file://{tmp_path}").collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html == long and page_id in (1, 2) else None
        expected.append((str(page_id), len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(str, expected)) == sorted(str((str(r.page_id), *tuple(r)[1:5])) for r in found)
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(p.read_bytes(), read_across_frames=True).read()
                     for p in sorted(tmp_path.glob("pages-*")))
    assert sum(1 for _ in parse_records(whole)) == len(rows) == len(index)
    assert {(r.page_id, r.bundle, r.frame, r.offset) for r in index} == {(r.page_id, r.bundle, r.frame, r.offset) for r in found}
    assert write_bundles(pages.where("false"), str(tmp_path)).count() == 0


def test_archives_are_measured_as_stored(spark, tmp_path):
    """The payload is changed on purpose after its record was made."""
    record = warc_record(1, "u", b"payload", None).replace(b"payload", b"damaged").replace(b"Length: 7", b"Length: 9")
    packed = zstandard.ZstdCompressor().compress(record)
    (tmp_path / "pages-0.warc.zst").write_bytes(packed + seek_table([(len(packed), len(record))]))
    found = read_bundles(spark, f"file://{tmp_path}").first()
    assert (found.payload_bytes, found.payload_digest) == (7, hashlib.sha1(b"damaged").hexdigest())


def test_bundles_of_a_lost_attempt_do_not_count(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x.org/{i}", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    folder = shared_folder(spark, f"{tmp_path}/archive")
    assert folder == f"file://{tmp_path}/archive"
    write_bundles(pages.where("page_id < 7"), folder)  # stands for an attempt whose result was never used
    bundles = [r.bundle for r in write_bundles(pages, folder).select("bundle").distinct().collect()]
    assert sorted(r.page_id for r in read_bundles(spark, folder, bundles).collect()) == list(range(20))
    assert read_bundles(spark, folder).count() == 27 and read_bundles(spark, folder, []).isEmpty()


def test_url_rules_and_templates(spark):
    rows = [(1, "https://WWW.Example.NET/en/5?x"), (2, "http://example.net/de/5"), (3, "http://a.example.com/de/"),
            (4, "http://a.example.com/en/1"), (5, "http://x.org/fr/9#t"), (6, "http://notexample.net/en/1"), (7, None),
            (8, "no scheme"), (9, "http://x.net"), (10, "x://y://z.org/fr/"), (1, "https://WWW.Example.NET/en/5?x"), (None, "http://x.org/fr/")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, verdict string")
    found = filter_urls(pages)
    assert found.count() == len(rows)
    assert {r.page_id: tuple(r)[1:5] for r in found.where("page_id IS NOT NULL").collect()} == {
        1: ("www.example.net", "/en/5", "example.net/en/", "allow"), 2: ("example.net", "/de/5", "net/", "block"),
        3: ("a.example.com", "/de/", "example.com/de/", "block"), 4: ("a.example.com", "/en/1", None, "allow"),
        5: ("x.org", "/fr/9", "org/fr/", "allow"), 6: ("notexample.net", "/en/1", "net/", "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("x.net", "", None, "allow"), 10: ("y:", "//z.org/fr/", None, "allow")}
    assert filter_urls(pages.where("false")).count() == 0
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()


def test_a_template_learns_from_its_labelled_pages(spark):
    rows = [(i, f"http://shop.com/{'win' if i % 2 else 'blog'}/{i}") for i in range(80)]
    rules = tuple(("shop.com", f"/{'win' if i % 2 else 'blog'}/{i}", "block" if i % 2 else "allow") for i in range(20, 60))
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[1].rule is None and found[1].verdict == "block" and found[0].verdict == "allow"
    assert found[1].template == "/win/*"


def test_templates_learn_from_labelled_documents(spark):
    """Pages, documents and labels are made up; /win is a rare section, and /new has no labels on a host of blocked pages."""
    urls = [f"http://shop.com/{'win' if i < 8 else 'tag' if i < 16 else 'blog'}/{i}" for i in range(400)]
    urls += [f"http://farm.com/{'old' if i < 430 else 'new'}/{i}" for i in range(400, 440)]
    pages = spark.createDataFrame([(i, u, f"<title>Text &amp; {i}</title>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    documents = spark.createDataFrame([(i, f"Text & {i} goes on") for i in range(440)], "doc_id long, text string")
    bad = [i for i in range(430) if i < 8 or i >= 400]
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(430) if i % 8 != 1], "doc_id long, quality int, toxic int")
    found = {r.page_id: r.verdict for r in filter_urls(pages, (), page_labels(pages, documents, labels)).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {*range(8), *range(400, 440)}


def test_search_equals_a_full_scan_and_skips_blocks(spark):
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (12, 16))
    vectors = [(i, [float(x) for x in centres[i % 12] + random.normal(0, 0.05, 16)]) for i in range(900)]
    vectors += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 16), (1003, [float("inf")] * 16), (1004, []),
                (1005, [1.0]), (None, [1.0] * 16), (1006, vectors[0][1]), (1007, vectors[0][1])]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in top_k(table.where("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.pad(np.float32(v), (0, 16 - len(v))).astype(float) * 1024).astype(int)
             for i, v in vectors if i is not None and i not in (1000, 1001, 1002, 1003)}
    assert set(found) == {i for i in whole if i % 100 == 0}
    for query, hits in found.items():
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert hits == [(i, -s) for s, i in scores]
    assert top_k(table.where("false"), table).count() == 0 == top_k(table, table.where("false")).count()


def test_pruning_leaves_blocks_unscored():
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 100, 256, axis=0)
    ids = np.arange(len(vectors))
    found, scores, scored = search_group(np.array([-1]), np.eye(8, dtype=np.int64)[:1], ids, vectors, 3)
    assert found.tolist() == [[0, 1, 2]] and scores.tolist() == [[100] * 3] and scored == 1


def test_replies_follow_what_they_quote(spark):
    """The messages are made up for this test."""
    rows = [(1, "user", "Hello  there"), (2, "assistant", "Hi!\nOn Monday, Ann wrote:\n> hello there"),
            (3, "user", "Thanks\n> Hi!\n> > Hello there"), (4, "user", "Hello there"),
            (5, "assistant", "Welcome\n> Hello there"), (6, "user", "Trimmed\n> Welcome"), (7, "user", None), (8, "user", ""),
            (9, "user", "Unknown\n> never said"), (None, "user", "Hello there"), (4, "user", "Hello there"),
            (10, "user", "Older levels trimmed\n> Thanks\n>> hi!")]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "message_id long, role string, text string, parent_id int")
    found = link_replies(messages)
    assert found.count() == len(rows)
    assert {r.message_id: (r.conversation_id, r.reply_level, r.parent_id, r.text) for r in found.collect() if r.message_id} == {
        1: (1, 0, None, "Hello  there"), 2: (1, 1, 1, "Hi!"), 3: (1, 2, 2, "Thanks"), 4: (4, 0, None, "Hello there"),
        5: (4, 1, 4, "Welcome"), 6: (4, 2, 5, "Trimmed"), 7: (7, 0, None, ""), 8: (8, 0, None, ""), 9: (9, 0, None, "Unknown"),
        10: (1, 3, 3, "Older levels trimmed")}
    assert link_replies(messages.where("false")).count() == 0
