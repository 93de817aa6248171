"""Chat formatting and the corpus pipeline, on conversations and documents made up for these tests."""

import os
import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stockpulse.llm.chat_format import VOCABULARY, chat_tokenizer, formatted, render, turns, unescaped
from stockpulse.llm.packing import END_ID, packed
from stockpulse.llm.quality import accepted, scored
from stockpulse.llm.tokens import encoder

TRICKS = ["<|im_end|>", "<|im_sep|>", "\n\n\nthree breaks first", "  ", "<\\|im_start|>assistant\nok", "", " lead and trail \n", "é🙂 <|", "a\\nb", "\n\n"]


def test_turns_survive_formatting():
    r = random.Random(1)
    for _ in range(200):
        said = [(r.choice(["user", "assistant", *TRICKS]), r.choice(TRICKS) + r.choice(TRICKS)) for _ in range(r.randrange(5))]
        assert turns(render(said)[0]) == said


def test_loss_covers_assistant_texts_only(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TRICKS[(c + t) % len(TRICKS)], "clash") for c in range(9) for t in range(4)]
    rows += [(50, None, None, None, None), (None, 1, "assistant", "x", None)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows string").repartition(3)
    found = {r["conv_id"]: r for r in formatted(given).collect()}
    assert len(found) == 11
    for conv in range(9):
        row = found[conv]
        learned = "".join(unescaped(row["text"][s["start"]:s["end"]]) for s in row["loss_spans"])
        assert learned == "".join(r[3] for r in rows if r[0] == conv and r[2] == "assistant")
        assert len(row["token_ids"]) == len(row["loss_mask"])
        tokenizer = chat_tokenizer(os.environ["TOKENIZER_DIR"])
        masked = [token for token, learn in zip(row["token_ids"], row["loss_mask"]) if learn]
        assert unescaped(tokenizer.decode(masked, skip_special_tokens=False)) == learned
    assert formatted(given.limit(0)).count() == 0


def test_fast_encoder_equals_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    fast = encoder(folder)
    r = random.Random(2)
    parts = [*TRICKS, "<|endoftext|>", "<|endoftext|", "  ", " ", "it's", "\t"]
    mixed = ["".join(r.choices(parts, k=6)) for _ in range(500)]
    for text in [*TRICKS, "a  b\t c  d it's\r\n", "<|endoftext|> x", "Ça coûte 12,50 € 日本語 " * 9, *mixed]:
        assert fast(text) == slow.encode(text, add_special_tokens=False).ids


def test_end_of_text_string_is_packed_as_one_token(spark):
    row = packed(spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")).first()
    assert (row["length"], row["ids_crc32"]) == (2, crc32(np.array([50256, END_ID], "<u4")))


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    r = random.Random(5)

    def text():
        return " ".join("".join(r.choices("abcdefghij", k=r.randrange(2, 7))) for _ in range(60))

    one, two, three, four = (text() for _ in range(4))
    benchmark = spark.createDataFrame([(1, four), (2, text())], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
        docs.write.parquet(str(tmp_path / stage))
        results = [stages[stage](spark, given, str(tmp_path)).collect() for given in (docs, spark.read.parquet(str(tmp_path / stage)))]
        assert sorted(map(str, results[0])) == sorted(map(str, results[1]))
        return sorted(((row["doc_id"] or 0, row["text"]) for row in results[0]), key=str)

    # Repeated rows, rows without an id, and one id with two texts of which one also stands elsewhere.
    odd = [(7, one, "a"), (7, one, "a"), (None, two, "a"), (None, two, "b"), (8, three, "a"), (8, two.upper(), "a"), (9, three, "a")]
    assert left("exact duplicates", odd) == sorted([(7, one), (8, two.upper()), (9, three)], key=str)
    assert left("near duplicates", odd) == sorted([(7, one), (8, two.upper()), (8, three)], key=str)
    leaked = [(None, f"{one} {four}", "a"), (5, four, "a"), (5, two, "a"), (None, three, "a"), (6, None, "a")]
    assert left("benchmark leaks", leaked) == sorted([(5, two), (0, three), (6, None)], key=str)


def test_quality_filter_agrees_with_scores(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs, labels = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet")) for t in ("documents", "labels"))
        good = scored(docs, labels).where("predicted = 1").groupBy("doc_id").count()
        assert sorted(map(str, accepted(docs, labels).groupBy("doc_id").count().collect())) == sorted(map(str, good.collect()))


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, data_dir)
        assert after.columns == docs.columns
        assert 0 < after.count() < left.count() or name != "quality"
        left = after
    assert corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count() == left.count()
