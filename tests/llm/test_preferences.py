"""The chat turns in this module are synthetic test data."""

import random

from flagfall.llm.preferences import ChatTemplate, format_pairs, format_preferences
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import with_conflicting_columns

TEMPLATE = ChatTemplate(opening="<", separator=">", closing="|")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def reference_pair(conv_id, *tables):
    conversations = []
    for rows in tables:
        unique_turns = {
            (n is None, n or 0, role or "unknown", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        }
        conversations.append([turn[2:] for turn in sorted(unique_turns)])
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(*conversations)) if a != b),
        min(map(len, conversations)),
    )

    def render(turns):
        text, mask = "", []
        for role, content in turns:
            text += f"<{role}>{content}|"
            mask += [(len(text) - len(content) - 1, len(text))] * (role == "assistant")
        return text, mask

    texts, masks = zip(
        *(render(conversation[prefix_len:]) for conversation in conversations)
    )
    return (
        conv_id,
        prefix_len,
        render(conversations[0][:prefix_len])[0],
        *texts,
        *masks,
        all(masks),
    )


def test_formats_prompt_responses_and_masks(spark):
    prompt = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes?"), (1, 2, "user", "2+2")]
    chosen = [*prompt, (1, 3, "assistant", "4😀")]
    rejected = [
        (1, 5, "assistant", "4"),
        (1, 4, "user", "No"),
        (1, 3, "assistant", "5"),
        *prompt,
    ]
    (pair,) = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
    ).collect()
    assert (pair.prompt_turns, pair.prompt) == (
        3,
        "<user>Hi|<assistant>Yes?|<user>2+2|",
    )
    assert (pair.chosen, pair.chosen_mask) == ("<assistant>4😀|", [(11, 14)])
    assert (pair.rejected, pair.rejected_mask) == (
        "<assistant>5|<user>No|<assistant>4|",
        [(11, 13), (33, 35)],
    )
    assert pair.trainable


def test_edge_case_pairs_match_reference(spark):
    rng = random.Random(0)

    def generate_turn():
        conv_id = rng.choice([None, *range(150)])
        turn_index = rng.choice([None, *range(5)])
        return (
            conv_id,
            turn_index,
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", "é\n", "b|"]),
        )

    shared_turns = [generate_turn() for _ in range(400)] + [
        (500, 0, "assistant", "long " * 200_000)
    ]
    chosen = (
        shared_turns * 2
        + [generate_turn() for _ in range(100)]
        + [(501, 0, "assistant", "alone")]
    )
    rejected = shared_turns + [generate_turn() for _ in range(100)]
    actual = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
    ).collect()
    conv_ids = sorted({row[0] for row in chosen + rejected} - {None})
    assert sorted(actual) == [
        reference_pair(conv_id, chosen, rejected) for conv_id in conv_ids
    ]


def test_formats_array_pairs_without_shuffle(spark):
    user_turn = ("user", "Hi")
    rows = [
        (1, [user_turn, ("assistant", "a")], [user_turn, ("assistant", None)])
    ] * 2 + [(None, None, [None, (None, "b")])]
    turns_type = "array<struct<role: string, text: string>>"
    pairs_df = create_literal_df(
        spark, rows, f"conv_id bigint, chosen {turns_type}, rejected {turns_type}"
    )
    formatted_df = format_pairs(
        pairs_df.selectExpr("*", "7 AS prompt_turns", "'x' AS prompt"), TEMPLATE
    )
    assert formatted_df.collect() == [
        *[
            (
                1,
                1,
                "<user>Hi|",
                "<assistant>a|",
                "<assistant>|",
                [(11, 13)],
                [(11, 12)],
                True,
            )
        ]
        * 2,
        (None, 0, "", "", "<unknown>|<unknown>b|", [], [], False),
    ]
    assert (
        "Exchange" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "Hi")])
    plan = (
        format_preferences(turns_df, turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert format_preferences(turns_df.limit(0), turns_df.limit(0)).count() == 0
