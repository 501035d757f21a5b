"""Tables whose rows hold megabytes."""

from saleslake.llm import lexical
from saleslake.llm.storage import ROWS_AT_A_TIME


def test_index_segments_are_searched_one_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical, "SEGMENT_DOCS", 2)
    docs = spark.createDataFrame([(i, f"word number{i}") for i in range(12)], "doc_id long, text string").coalesce(1)
    lexical.build_index(docs).write.parquet(f"{scratch}/index")
    sizes, before = f"{scratch}/sizes", [spark.conf.get(name) for name in ROWS_AT_A_TIME]

    def noted(batches):
        with open(sizes, "a") as f:
            for batch in batches:
                f.write(f"{len(batch)} ")
                yield from plain([batch])

    plain = lexical._rows
    monkeypatch.setattr(lexical, "_rows", noted)
    items = spark.createDataFrame([(1, "number3 word")], "item_id long, text string")
    found = lexical.search(spark.read.parquet(f"{scratch}/index"), items).collect()
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"])][0] == 3
    assert set(open(sizes).read().split()) == {"1"}
    assert [spark.conf.get(name) for name in ROWS_AT_A_TIME] == before
