"""Test the pipeline end to end on a corpus with injected edge cases. The credential is fake."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.scratch import stored
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_document,
    generate_text,
    words_of,
)

CLEAN_DOC_IDS = set(range(240))
FOREIGN, NULL, BLANK, COPY, NEAR_COPY, LEAK, UNLABELLED = range(1000, 1007)


@pytest.fixture(scope="module")
def rows():
    rng, langs = random.Random(1), list(SYLLABLES)
    rows = [
        make_document(
            n,
            generate_text(rng, 80 if n else 30_000, langs[n % 3]),
            langs[n % 3],
            "abcd"[n % 4],
        )
        for n in CLEAN_DOC_IDS
    ]
    return rows + [
        rows[7],
        make_document(FOREIGN, "съешь же ещё этих мягких булок"),
        make_document(NULL, None, "ka"),
        make_document(BLANK, "", "ka"),
        make_document(COPY, rows[1][1], "br", "d"),
        make_document(NEAR_COPY, f"{rows[0][1]} kari", "ka", "a"),
        make_document(
            LEAK,
            f"{generate_text(rng, 200)} token=karitomisu {generate_text(rng, 200)}",
            "ka",
            "d",
        ),
        make_document(UNLABELLED, generate_text(rng, 80, "ou")),
        make_document(None, generate_text(rng, 80), "ka", "d"),
    ]


@pytest.fixture(scope="module")
def stages(spark, frame, rows):
    extra_columns = dict.fromkeys(
        ["score", "rejected", "document", "row", "size", "blob"], F.lit("x")
    )
    documents_df = frame(rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)
    results = {}
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = stored(stage(spark, documents_df, "unused"), name)
        results[name] = documents_df.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_language_id_drops_only_unidentifiable_texts(rows, stages):
    assert ids(rows) - ids(stages["language_id"]) == {FOREIGN: 1, NULL: 1, BLANK: 1}
    assert [row.lang for row in stages["language_id"] if row.doc_id == UNLABELLED] == [
        "ou"
    ]


def test_language_id_drops_mislabelled_texts_and_keeps_clean_ones(
    spark, frame, larger_sample
):
    # Generate five similar texts each for three synthetic languages and for random gibberish.
    rng = random.Random(1)
    scripts = [
        ("бвгдклмнпрст", "аеиоуыя"),
        ("βγδκλμνπρστ", "αεηιουω"),
        ("kjvhlmptszw", "aeiouyä"),
    ]
    syllable_sets = [
        [rng.choice(consonants) + rng.choice(vowels) for _ in range(40)]
        for consonants, vowels in scripts
    ]
    texts = [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        for syllables in (*syllable_sets, "abcdefghijklmnopqrstuvwxyz")
        for num_words in (50, 120, 300, 700, 1500)
    ]
    unknown_lang_rows = [
        make_document(-n, text, "en") for n, text in enumerate(texts, 1)
    ]
    unknown_lang_rows += [
        make_document(-21, texts[-1], "de"),
        make_document(-22, texts[-1]),
    ]
    singleton_lang_row = make_document(-23, "აბა გედი ლომუ ნარი სოთა", "xx")
    documents_df = spark.read.parquet(f"{larger_sample.folder}/documents.parquet")
    documents_df = documents_df.unionByName(
        frame([*unknown_lang_rows, singleton_lang_row], DOCUMENTS_SCHEMA)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents_df, "unused")
    assert ids(filtered_df.collect()) == ids(documents_df.collect()) - ids(
        unknown_lang_rows
    )


def test_dedup_drops_only_exact_and_near_duplicates(stages):
    dropped_ids = ids(stages["language_id"]) - ids(stages["simhash_dedup"])
    assert dropped_ids == {7: 1, COPY: 1, NEAR_COPY: 1}


def test_secret_scan_redacts_only_the_secret(stages):
    assert ids(stages["secret_scan"]) == ids(stages["simhash_dedup"])
    [redacted_row] = set(stages["secret_scan"]) - set(stages["simhash_dedup"])
    assert (redacted_row.doc_id, redacted_row.n_chars) == (LEAK, len(redacted_row.text))
    assert "token" not in redacted_row.text and " [REDACTED] " in redacted_row.text


def test_mixing_applies_source_weights_and_preserves_total_size(stages):
    before, after = Counter(), Counter()
    for word_counts, name in ((before, "secret_scan"), (after, "source_mixing")):
        for row in stages[name]:
            word_counts[row.source] += len(words_of(row.text))
    assert after.total() == pytest.approx(before.total(), abs=3)
    assert after["a"] == pytest.approx(2.5 * after["b"], abs=3)
    assert after[None] == 3 * before[None]


def test_packing_includes_every_mixed_row(stages):
    first_pieces = [row for row in stages["sequence_packing"] if row.piece == 0]
    assert ids(first_pieces) == ids(stages["source_mixing"])
    assert max(row.offset + row.length for row in stages["sequence_packing"]) == 2048


def test_pipeline_handles_empty_corpus(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
