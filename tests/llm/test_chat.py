"""Tests for building chat training examples. All conversations are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from fieldlens.llm.chat import (
    escape,
    build_reply_examples,
    extract_loss_text,
    parse_turns,
    unescape,
)
from fieldlens.llm.jobs import chat_examples

SCHEMA = "conv_id long, turn int, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def random_adversarial_text(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choices([*CONTROL_TOKENS, *"<>|\\\\/s[\n$🙂", "INST]"], k=rng.randint(0, 9))
    )


def test_examples_have_full_context_and_loss_span_covers_only_reply(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"t{turn}🙂") for turn, role in enumerate(roles)][::-1]
    first, second = (
        build_reply_examples(spark.createDataFrame(rows, SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.text
        == "<s><|system|>\nt0🙂</s>\n<|user|>\nt1🙂</s>\n<|assistant|>\nt2🙂</s>\n"
    )
    assert second.text == first.text + "<|user|>\nt3🙂</s>\n<|assistant|>\nt4🙂</s>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "t2🙂",
        "t4🙂",
    ]
    assert (first.n_turns, second.n_turns, second.is_whole) == (3, 5, False)


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    texts_df = spark.createDataFrame(
        [(random_adversarial_text(n),) for n in range(3_000)] + [("a < b\\n",)],
        ["text"],
    )
    rows = texts_df.select("text", escape("text"), unescape(escape("text"))).collect()
    for text, escaped, restored in rows:
        assert restored == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )
    assert rows[-1][1] == "a < b\\n"


def test_adversarial_roles_and_texts_round_trip(spark):
    rows = [
        (
            n // 6,
            n % 6,
            "assistant" if n % 5 < 2 else random_adversarial_text(-n),
            random_adversarial_text(n),
        )
        for n in range(600)
    ]
    examples_df = build_reply_examples(
        spark.createDataFrame(rows, SCHEMA), keep_unanswered=True
    )
    parsed = examples_df.select(
        "conv_id", "n_turns", "is_whole", parse_turns("text"), extract_loss_text()
    )
    parsed = parsed.collect()
    assert sorted(row.conv_id for row in parsed if row.is_whole) == list(range(100))
    for conv_id, n_turns, _, turns, loss_text in parsed:
        expected = [row[2:] for row in rows[6 * conv_id :][:n_turns]]
        assert list(map(tuple, turns)) == expected
        assert loss_text == (expected[-1][1] if expected[-1][0] == "assistant" else "")


def test_splitting_long_conversation_produces_same_examples(spark):
    rows = [(int(n > 3), n, ["user", "assistant"][n % 2], f"t{n}") for n in range(45)]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    unsplit_rows, split_rows = (
        build_reply_examples(turns_df, turns_per_part=size).collect()
        for size in (100, 8)
    )
    assert sorted(row[:-1] for row in split_rows) == sorted(
        row[:-1] for row in unsplit_rows
    )
    assert Counter(row.part for row in split_rows) == {
        None: 2,
        **dict.fromkeys(range(5), 4),
    }


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = "x\\" * 300_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", "lost"),
    ]
    extra_columns = {
        name: lit(0) for name in ("id", "said", "turns", "n_turns", "loss_start")
    }
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
    examples_df = build_reply_examples(turns_df)
    ((parsed_turns, loss_text),) = examples_df.select(
        parse_turns("text"), extract_loss_text()
    ).collect()
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", long_text),
    ]
    assert list(map(tuple, parsed_turns)) == expected and loss_text == long_text
    assert build_reply_examples(turns_df.limit(0)).collect() == []


def test_chat_examples_job_uses_one_shuffle_and_no_python_udfs(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    examples_df = chat_examples(spark, medium_dir)
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    assert examples_df.count() == turns_df.filter("role = 'assistant'").count()
