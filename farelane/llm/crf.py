"""A linear-chain conditional random field (CRF) for word-level language identification (Lafferty et al., 2001).

A word's emission score for a language is the sum of the weights of its hashed character n-grams, prefixes and
suffixes, and of its lexicon features. A learned transition matrix scores the languages of adjacent words.
Forward-backward computes each word's marginal probabilities, used for both tagging and the training gradient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm import batches

batches.register_pickle_by_value(__name__)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_AFFIX_LENGTHS = (3, 4)
_CELLS_PER_BLOCK = 2**24

_WORDS_PER_SEQUENCE = 32
_SEQUENCES_PER_STEP = 64
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.3


@dataclass
class Crf:
    """CRF parameters. ``weights`` has a row per hashed feature; ``listed`` flags each ``lexicon`` word's languages."""

    languages: list[str]
    lexicon: list[str]
    listed: np.ndarray
    weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashed feature indices (rows of ``weights``) and their ascending word indices, per n-gram length.

        Words are padded with spaces, so boundary n-grams cover short affixes. Longer affixes are added separately.
        """
        padded = "".join(f" {word} " for word in words.to_pylist())
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_indices = batches.parent_indices(pc.utf8_length(words).to_numpy() + 2)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        is_space = code_points == ord(" ")
        for offset in range(max(_AFFIX_LENGTHS) + 1):
            hashes = batches.extend_hash(hashes[:-1], code_points[offset:])
            mask = word_indices[: len(hashes)] == word_indices[offset:]
            if offset >= _MAX_NGRAM_LENGTH:
                mask &= is_space[: len(hashes)] | is_space[offset:]
            yield (hashes[mask] % np.uint64(len(self.weights))).astype(
                np.int32
            ), word_indices[offset:][mask]

    def lexicon_features(self, words: pa.Array) -> np.ndarray:
        lexicon_indices = (
            pc.index_in(words, pa.array(self.lexicon, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return self.listed[lexicon_indices]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        scores = self.lexicon_features(words) @ self.lexicon_weights
        for feature_indices, word_indices in self.features(words):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            scores[word_indices[starts]] += np.add.reduceat(
                self.weights.take(feature_indices, axis=0), starts
            )
        return scores


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[batches.TokenizedTexts, np.ndarray]:
    """Return the words that contain a letter, lowercased and stripped of leading and trailing non-letters.

    Also return each word's position in its text before filtering.
    """
    words = batches.split_words(texts)
    normalized = pc.utf8_lower(words.spellings)
    has_non_letters = pc.invert(pc.utf8_is_alpha(normalized))
    trimmed = [
        _strip_non_letters(word)
        for word in normalized.filter(has_non_letters).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, has_non_letters, pa.array(trimmed, normalized.type)
    )
    valid_indices = np.flatnonzero(
        (pc.binary_length(normalized).to_numpy() > 0)[words.ids]
    )
    text_indices = batches.parent_indices(words.per_text)[valid_indices]
    encoded = normalized.dictionary_encode()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    positions = valid_indices - batches.offsets(words.per_text)[text_indices]
    return (
        batches.TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy()[words.ids[valid_indices]],
            word_counts,
        ),
        positions,
    )


def _strip_non_letters(word: str) -> str:
    if (stripped := word.strip(".,;:!?\"'()")).isalpha():
        return stripped
    letter_indices = [
        index for index, character in enumerate(word) if character.isalpha()
    ]
    return word[letter_indices[0] : letter_indices[-1] + 1] if letter_indices else ""


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    potentials: np.ndarray,
    ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token marginals and expected transition counts for a batch of concatenated sequences.

    ``potentials[ids]`` are the tokens' exponentiated scores. Sequences are sorted by descending length and processed
    one time step at a time, so the sequences active at a step are a prefix of those active at the previous step.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    sequence_indices = batches.parent_indices(lengths)
    step_indices = np.arange(len(ids)) - batches.offsets(lengths)[sequence_indices]
    step_offsets = batches.offsets(np.bincount(step_indices))
    packed_indices = step_offsets[step_indices] + rank[sequence_indices]
    packed_ids = np.empty_like(ids)
    packed_ids[packed_indices] = ids
    emissions = potentials.take(packed_ids, axis=0)
    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones_like(transition_potentials)
    forward = emissions.copy()
    pairwise_sums = np.zeros_like(transition_potentials)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            step_offsets[2:].tolist(),
            strict=True,
        )
    )
    for prev_start, start, stop in steps:
        current = forward[start:stop]
        current *= (
            forward[prev_start : prev_start + stop - start] @ transition_potentials
        )
        current /= current @ ones
    # Backward pass, in place: ``emissions`` becomes potential * backward message, and ``forward`` the marginals.
    for prev_start, start, stop in reversed(steps):
        prev_step = slice(prev_start, prev_start + stop - start)
        backward = emissions[start:stop] @ transition_potentials.T
        scale = (forward[prev_step] * backward) @ ones
        pairwise_sums += (forward[prev_step] / scale).T @ emissions[start:stop]
        backward /= scale
        forward[prev_step] *= backward
        emissions[prev_step] *= backward
    forward /= forward @ ones
    return forward.take(packed_indices, axis=0), pairwise_sums * transition_potentials


def _synthesize_code_switching(
    words: batches.TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate code-switched training data by splitting monolingual texts into short runs and shuffling the runs."""
    text_indices = batches.parent_indices(words.per_text)
    is_run_start = (rng.random(len(text_indices)) < 1 / _MEAN_RUN_WORDS) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    order = np.argsort(
        rng.permutation(is_run_start.sum())[np.cumsum(is_run_start) - 1], kind="stable"
    )
    return words.ids[order], labels[text_indices[order]]


def fit(
    texts: list[str],
    langs: list[str],
    lexicons: dict[str, list[str]],
    epochs: int,
    features: int,
    seed: int,
) -> Crf:
    """Maximise conditional likelihood on synthetic code-switched data by AdaGrad. Each text must contain a letter."""
    languages = sorted(set(langs))
    lexicon = sorted(
        {word for language in languages for word in lexicons.get(language, ())}
    )
    membership = np.zeros((len(lexicon) + 1, len(languages)), np.float32)
    for column, language in enumerate(languages):
        membership[:-1, column] = np.isin(lexicon, lexicons.get(language, []))
    parameters = [
        np.zeros((num_rows, len(languages)), np.float32)
        for num_rows in (features, len(languages), len(languages))
    ]
    model = Crf(languages, lexicon, membership, *parameters)
    accumulators = [np.ones_like(parameter) for parameter in parameters]

    words, _ = extract_normalized_words(pa.array(texts, pa.string()))
    labels = np.array([languages.index(lang) for lang in langs], int)
    rng = np.random.default_rng(seed)
    batch_size = _WORDS_PER_SEQUENCE * _SEQUENCES_PER_STEP
    for _ in range(epochs):
        ids, word_labels = _synthesize_code_switching(words, labels, rng)
        for start in range(0, len(ids), batch_size):
            batch = slice(start, start + batch_size)
            gradients = _gradients(
                model, words.spellings, ids[batch], word_labels[batch]
            )
            for parameter, accumulator, (rows, gradient) in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator[rows] += gradient**2
                parameter[rows] += (
                    _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
                )
    return model


def _gradients(
    model: Crf, vocabulary: pa.Array, ids: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return (row indices, observed - expected counts) for the hashed features, lexicon features and transitions."""
    words = vocabulary.take(ids)
    one_hot = np.eye(len(model.languages), dtype=np.float32)[labels]
    positions = np.arange(len(ids))
    lengths = np.bincount(positions // _WORDS_PER_SEQUENCE)
    marginals, expected_transitions = forward_backward(
        _potentials(model.word_scores(words)), positions, lengths, model.transitions
    )
    errors = one_hot - marginals
    feature_indices, word_indices = map(
        np.concatenate, zip(*model.features(words), strict=True)
    )
    active_features, inverse_indices = np.unique(feature_indices, return_inverse=True)
    feature_gradient = np.column_stack(
        [np.bincount(inverse_indices, column[word_indices]) for column in errors.T]
    )
    transition_ends = positions[positions % _WORDS_PER_SEQUENCE > 0]
    return [
        (active_features, feature_gradient),
        (slice(None), model.lexicon_features(words).T @ errors),
        (
            slice(None),
            one_hot[transition_ends - 1].T @ one_hot[transition_ends]
            - expected_transitions,
        ),
    ]


def _tag_block(model: Crf, texts: pa.Array) -> pa.StructArray:
    words, positions = extract_normalized_words(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    text_labels = np.full(len(texts), num_languages)
    scores = np.zeros(len(texts))
    word_labels = np.zeros(0, int)
    if len(words.ids):
        potentials = _potentials(model.word_scores(words.spellings))
        marginals, _ = forward_backward(
            potentials, words.ids, words.per_text, model.transitions
        )
        has_words = words.per_text > 0
        word_labels = marginals.argmax(axis=1)
        expected = np.add.reduceat(
            marginals, batches.offsets(words.per_text)[:-1][has_words], dtype=np.float64
        )
        text_labels[has_words], scores[has_words] = expected.argmax(
            axis=1
        ), expected.max(axis=1) / expected.sum(axis=1)
    text_indices = batches.parent_indices(words.per_text)
    starts = np.flatnonzero(
        (np.diff(word_labels, prepend=-1) != 0)
        | (np.diff(text_indices, prepend=-1) != 0)
    )
    ends = np.append(starts[1:], len(word_labels))[: len(starts)] - 1
    flat_spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            pa.array(positions[starts], pa.int32()),
            pa.array(positions[ends], pa.int32()),
        ],
        ["lang", "first_word", "last_word"],
    )
    spans = batches.to_list_array(
        flat_spans, np.bincount(text_indices[starts], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [label_names.take(text_labels), pa.array(scores), spans],
        ["lang_pred", "score", "spans"],
    )


def tag_columns(model: Crf, columns: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
    """Yield batches with each text's dominant language, its expected share of the words, and the language spans."""
    block_bytes = min(
        batches.BLOCK_BYTES, _CELLS_PER_BLOCK // max(len(model.languages), 1)
    )
    for texts in columns:
        for start, stop in batches.text_spans(texts, block_bytes):
            yield _tag_block(model, texts[start:stop])
