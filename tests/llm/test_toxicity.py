"""Test the clause grammar, lexicon training and held-out accuracy. The toxic sentences are synthetic test data."""

import math
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import clause_grammar, queries, toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal

GRAMMAR = clause_grammar.build_clause_grammar()
PARTS = clause_grammar.build_cascade()
SCORER = toxicity.Scorer()
HALVING_SCORER = toxicity.Scorer(toxicity.ToxicityModel(fading=0.5))
LABEL_SCHEMA = "doc_id bigint, toxic int"


def run(transducer: clause_grammar.Transducer, symbols: list) -> tuple[list, float]:
    state, outputs, total_weight = 0, [], 0.0
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs = [*outputs, output]
        total_weight = total_weight + weight
    return outputs, total_weight


@settings(max_examples=300)
@given(st.lists(st.sampled_from(clause_grammar.ALPHABET)))
def test_composed_transducer_matches_sequential_cascade(symbols):
    outputs, total_weight = symbols, 0.0
    for transducer in PARTS:
        outputs, weight = run(transducer, outputs)
        total_weight += weight
    assert run(GRAMMAR, symbols) == (outputs, total_weight)


@pytest.mark.parametrize(
    "hostile, harmless",
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You’re trash!", "Take out the trash. You know where it goes."),
        ("I will kill you.", "We will kill the process."),
        (
            "We will destroy them. " * 5,
            "We will kill the process. Ich will die Datei. " * 20,
        ),
        ("I am going to hurt him", "I would never hurt him"),
        ("No, not now, you MORONS", 'She said "Go. You are a moron" and left.'),
        ("He said so, but you are a stupid clown", "He said you are a stupid clown"),
        ("pathetic idiot", "an idiom about scumble"),
        ("Kill yourself.", "Don't hurt yourself."),
        (
            "Well, just go hang yourself",
            "Beat them until fluffy. It is easy to burn yourself.",
        ),
        ("I told you I will kill you.", "She told you I will kill you."),
        ("I already said you are an idiot.", "I know that he said you are an idiot."),
        ("I will\nkill you.", "I will\n\nkill you."),
        (
            "You are garbage.",
            "Garbage is collected. Useless objects are garbage. They go to the trash. "
            * 30,
        ),
    ],
)
def test_score_depends_on_clause_context(hostile, harmless):
    assert SCORER.score(hostile)[0] >= toxicity.THRESHOLD > SCORER.score(harmless)[0]


def is_in_scope(
    words: list[str], index: int, trigger: str, scoped_words: tuple
) -> bool:
    """Return whether ``words[index]`` is in ``scoped_words`` and ``trigger`` is among the three preceding non-scoped words."""
    return (
        words[index] in scoped_words
        and trigger in [word for word in words[:index] if word not in scoped_words][-3:]
    )


def reference_score(text: str) -> float:
    """Score negation, threats and targets using context windows. Assumes no reported speech, commas or imperatives."""
    insult_weights = {"idiot": 4, "trash": 2}
    targeted_weight = 0.0
    untargeted_weights = []
    for words in map(str.split, text.split(".")):
        words = [
            "it" if is_in_scope(words, i, "not", (*insult_weights, "kill")) else word
            for i, word in enumerate(words)
        ]
        threats = [
            i for i in range(len(words)) if is_in_scope(words, i, "will", ("kill",))
        ]
        insults = {
            i: insult_weights[word]
            for i, word in enumerate(words)
            if word in insult_weights
        }
        targets, attacks = [i for i, word in enumerate(words) if word == "you"], [
            *threats,
            *insults,
        ]
        match_ends = [
            max(attack, target)
            for attack in attacks
            for target in targets
            if -2 <= attack - target <= 5
        ]
        if not match_ends:
            untargeted_weights.append(sum(insults.values()))
            continue
        cursor = min(match_ends)
        while (
            preceding_attacks := [i for i in attacks if cursor - 2 <= i < cursor]
        ) and cursor not in threats:
            cursor = max(preceding_attacks)
        targeted_weight += (
            3
            + sum(insults.values())
            + 2 * ((cursor in threats) + sum(i > min(match_ends) for i in threats))
        )
    decayed_weight = sum(
        weight / 2**rank
        for rank, weight in enumerate(sorted(untargeted_weights, reverse=True))
    )
    return 1 / (1 + math.exp(4 - targeted_weight - decayed_weight))


@settings(max_examples=1_000)
@given(
    st.lists(
        st.sampled_from("you not will kill idiot trash it it it .".split()), max_size=25
    ).map(" ".join)
)
def test_grammar_matches_reference_scorer(text):
    assert HALVING_SCORER.score(text)[0] == pytest.approx(reference_score(text))


def test_learns_rare_short_insult_among_many_more_frequent_candidates(table):
    toxic_texts = [
        f" own{i} ".join(["idiot", *(f"w{number}" for number in range(12_000))])
        for i in range(6)
    ]
    toxic_texts += [f"{prose(seed)} xq" for seed in range(4)]
    clean_texts = [prose(seed) for seed in range(100, 110)]
    labels_df = table(
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ],
        LABEL_SCHEMA,
    )
    lexicon = toxicity.train_model(
        table(list(enumerate(toxic_texts + clean_texts))), labels_df
    ).lexicon
    assert lexicon.keys() - toxicity.SEED_INSULTS.keys() == {"xq"}


def test_learns_target_weight_from_labels(table):
    texts = [
        f"{prose(seed)} {'You are' if seed % 3 else 'It is'} trash."
        for seed in range(90)
    ]
    labels_df = table(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)], LABEL_SCHEMA
    )
    model = toxicity.train_model(table(list(enumerate(texts))), labels_df)
    hostile_score, harmless_score = (
        toxicity.Scorer(model).score(text)[0] for text in ("you trash", "the trash")
    )
    assert (
        model.target_weight > clause_grammar.TARGET_WEIGHT
        and hostile_score >= toxicity.THRESHOLD > harmless_score
    )


def test_learns_stem_and_ignores_other_words_in_duplicated_text(table):
    toxic_texts = [
        f"{prose(seed)} zorb{seed}a {prose(seed + 200)} zorb{seed}b"
        for seed in range(8)
    ]
    toxic_texts += [f"{prose(50)} zorbix zorbox quuxa quuxe quuxi"] * 30
    clean_texts = [f"{prose(seed)} trash" for seed in range(100, 130)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ] + [(None, 1), (40, None), (0, 1)]
    model = toxicity.train_model(
        table(list(enumerate(toxic_texts + clean_texts))), table(labels, LABEL_SCHEMA)
    )
    assert (
        model.lexicon.keys() - toxicity.SEED_INSULTS.keys() == {"zorb*"}
        and "trash" not in model.lexicon
    )
    scorer = toxicity.Scorer(model)
    hostile_score, *harmless_scores = (
        scorer.score(text)[0]
        for text in ("Zorbling zorbs", prose(50), "not zorbling zorbs")
    )
    assert hostile_score >= toxicity.THRESHOLD > max(harmless_scores)


def test_handles_edge_case_rows(table):
    clean_rows = [(None, text, "mine") for text in [*EDGE_CASE_TEXTS, "x"]]
    docs_df = table(
        [*clean_rows, (None, "word " * 50_000 + "you idiot", "mine")],
        "doc_id bigint, text string, score string",
    )
    model = toxicity.train_model(docs_df, table([], LABEL_SCHEMA))
    assert model == toxicity.ToxicityModel()
    assert_rows_equal(toxicity.drop_toxic(docs_df, model), clean_rows)
    assert toxicity.score_toxicity(
        table([]), toxicity.train_model(table([]), table([(1, 1)], LABEL_SCHEMA))
    ).isEmpty()


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, tables_dir).select(
        "doc_id", "held_out", "predicted"
    )
    predicted = column(scores_df.filter("held_out"), "predicted")
    assert set(predicted) == {
        doc_id
        for doc_id in range(scores_df.count())
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    pairs = [
        (row["toxic"], predicted[row["doc_id"]])
        for row in read_table_rows(tables_dir, "labels")
        if row["doc_id"] in predicted
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.85 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.85 * (true_positives + pairs.count((0, 1)))
