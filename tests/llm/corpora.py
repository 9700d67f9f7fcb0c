"""Small test corpora. All texts and languages are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mi", "su", "na", "ko", "ya"],
    "br": ["brü", "gen", "sch", "lo", "ter", "ung", "ei", "ck"],
    "ou": ["ou", "ré", "que", "lle", "ç", "on", "ai", "eau"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "1 2 3 !!!",
    "a\x00b c É é 😀 d\x0be",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    def generate_word() -> str:
        num_syllables = rng.randint(1, 4)
        stem = "".join(
            rng.choices(SYLLABLES[lang], [9, 6, 4, 3, 2, 2, 1, 1], k=num_syllables)
        )
        return stem + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(num_words)).strip().capitalize()


def make_document(doc_id, text, lang=None, source=None) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def sort_by_repr(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)
