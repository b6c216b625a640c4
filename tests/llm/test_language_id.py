"""N-grams of whole characters, in any script."""

from __future__ import annotations

import random

import pytest

from adtide.llm.language_id import character_slots, identify, presence, train


@pytest.mark.parametrize("text", ["abcd", "жзий", "かなカナ", "😀😁😂😃"])
def test_ngrams_are_of_characters(text):
    """Four characters and two blanks: six single ones, five pairs and four triples."""
    assert len(character_slots(text)) == 6 + 5 + 4


def test_order_of_characters_counts_in_every_script():
    for left, right in (("abcd", "dcba"), ("жзий", "йизж"), ("かなカナ", "ナカなか")):
        assert (presence([left]) @ presence([right]).T).item() < 0.7


def test_case_and_missing_text():
    assert character_slots("ÉTÉ Ж").tolist() == character_slots("été ж").tolist()
    assert len(character_slots(None)) == len(character_slots("...")) == 0


def test_held_out_texts_and_texts_without_letters(spark):
    """Made-up languages, each with its own letters in part."""
    rng = random.Random(3)
    alphabets = {"a": "abcdefgh", "b": "efghijkl", "c": "жзийabcd"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(12))

    rows = [(key, text(lang), lang) for key, lang in enumerate([*alphabets] * 60)]
    table = spark.createDataFrame([*rows, (-1, None, "a"), (-2, "½ ① ² Ⅷ 7 _", "b"), (-3, text("c"), None)], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in identify(table, train(table.where("doc_id < 120"))).collect()}
    assert [found[key].lang_pred for key in range(120, 180)] == [lang for _, _, lang in rows[120:]]
    assert [found[key].lang_pred for key in (-1, -2, -3)] == ["und", "und", "c"]
    assert all(0 <= row.score <= 1 for row in found.values())
