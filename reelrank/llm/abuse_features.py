"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import TokenizedTexts, distinct, to_numpy_mask

# Common English abusive terms by category; plurals also match. More terms, in any language, are learned from labels.
LEXICONS = {
    "insult": """asshole bastard bitch brainless clown coward creep cretin degenerate dimwit disgusting dumb dumbass
        filth fool freak garbage idiot idiotic ignorant imbecile jackass jerk loser lowlife moron moronic parasite
        pathetic repulsive scum scumbag stupid trash ugly useless vermin vile worthless""".split(),
    "profanity": "bullshit crap damn fuck fucked fucker fucking goddamn piss shit shitty stfu wtf".split(),
    "threat": "behead choke kill kys lynch murder shoot stab strangle torture".split(),
}

# Second-person forms in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself you're you’re u ur du dich dir dein deine euch tu toi vous votre
    tú usted ustedes vosotros eres""".split()

# Trees break ties between splits by feature order, so the feature that is not diluted by text length comes first.
FEATURE_NAMES = (
    "abuse_in_worst_passage",
    *(f"{category}_density" for category in (*LEXICONS, "learned")),
    "abuse_density",
    "abusive_words",
    "distinct_abusive_words",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
    "words",
)

_PASSAGE_WORDS = 50
_PUNCTUATION = string.punctuation + "¡¿«»“”‘’„…–—"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^[0-9]\pL{3}|^(?:\pL[.\-_*]){2}"
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_REPEATED_CHAR_RE = re.compile(r"(.)\1{2,}")


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim surrounding punctuation and undo obfuscation ("1d1ot", "i.d.i.o.t", "idiooot").

    Returns the normalized words and a mask of those that were obfuscated. Each word gets a trailing space so that
    prefix matching can also match whole words.
    """
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION)).cast(pa.string())
    is_obfuscated = pc.match_substring_regex(
        normalized, f"{_OBFUSCATION_PATTERN}|{_ELONGATION_PATTERN}"
    )
    deobfuscated = [
        _REPEATED_CHAR_RE.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    return pc.binary_join_element_wise(normalized, "", " "), to_numpy_mask(
        is_obfuscated
    )


def extract_abuse_features(texts: pa.Array, learned_stems: Sequence[str]) -> np.ndarray:
    """Return one feature vector per full text, in `FEATURE_NAMES` order. Null or blank texts produce all zeros."""
    tokens = TokenizedTexts.of(texts)
    text_indices = tokens.owners()
    num_texts = len(texts)
    lengths = np.maximum(tokens.lengths, 1)
    normalized, is_obfuscated = normalize_words(tokens.spellings)

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero((vocab_values != 0)[tokens.codes])
        return (
            np.bincount(
                text_indices[indices], vocab_values[tokens.codes[indices]], num_texts
            )
            / lengths
        )

    def match_lexicon(lexicon: Sequence[str], suffixes: Sequence[str]) -> np.ndarray:
        return to_numpy_mask(
            pc.is_in(
                normalized,
                pa.array(
                    [f"{word}{suffix} " for word in lexicon for suffix in suffixes]
                ),
            )
        )

    category_masks = [
        match_lexicon(lexicon, ["", "s"]) for lexicon in LEXICONS.values()
    ] + [_starts_with_any(normalized, learned_stems)]
    is_abuse = np.any(category_masks, axis=0)
    is_pronoun = match_lexicon(SECOND_PERSON_PRONOUNS, [""])
    abuse_indices = np.flatnonzero(is_abuse[tokens.codes])
    pronoun_indices = np.flatnonzero(is_pronoun[tokens.codes])
    # Pad positions between texts so that a sliding window never spans two texts.
    abuse_positions, pronoun_positions = (
        indices + _PASSAGE_WORDS * text_indices[indices]
        for indices in (abuse_indices, pronoun_indices)
    )

    window_counts = np.searchsorted(
        abuse_positions, abuse_positions + _PASSAGE_WORDS
    ) - np.arange(len(abuse_indices))
    padded_positions = np.concatenate([[-np.inf], pronoun_positions, [np.inf]])
    next_pronoun = np.searchsorted(padded_positions, abuse_positions)
    pronoun_distance = np.minimum(
        padded_positions[next_pronoun] - abuse_positions,
        abuse_positions - padded_positions[next_pronoun - 1],
    )
    max_window_counts = np.zeros(num_texts)
    proximity = np.zeros(num_texts)
    np.maximum.at(max_window_counts, text_indices[abuse_indices], window_counts)
    np.maximum.at(
        proximity, text_indices[abuse_indices], 1 - pronoun_distance / _PASSAGE_WORDS
    )

    trimmed = pc.utf8_trim(tokens.spellings, _PUNCTUATION)
    trimmed_lengths = pc.utf8_length(trimmed).to_numpy()
    columns = [
        max_window_counts,
        *map(mean_per_text, category_masks),
        mean_per_text(is_abuse),
        np.bincount(text_indices[abuse_indices], minlength=num_texts),
        np.bincount(
            distinct(text_indices[abuse_indices] << 32 | tokens.codes[abuse_indices])
            >> 32,
            minlength=num_texts,
        ),
        mean_per_text(is_pronoun),
        proximity,
        mean_per_text(to_numpy_mask(pc.utf8_is_upper(trimmed)) & (trimmed_lengths > 1)),
        mean_per_text(pc.count_substring(tokens.spellings, "!").to_numpy()),
        mean_per_text(pc.utf8_length(tokens.spellings).to_numpy() - trimmed_lengths),
        mean_per_text(is_obfuscated),
        mean_per_text(is_obfuscated & is_abuse),
        tokens.lengths,
    ]
    return np.column_stack(columns).astype(np.float64)


def _starts_with_any(vocabulary: pa.Array, stems: Sequence[str]) -> np.ndarray:
    if not stems:
        return np.zeros(len(vocabulary), bool)
    escaped_stems = (
        "".join(rf"\x{{{ord(character):x}}}" for character in stem) for stem in stems
    )
    return to_numpy_mask(
        pc.match_substring_regex(vocabulary, f"^(?:{'|'.join(escaped_stems)})")
    )
