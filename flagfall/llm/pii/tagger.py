"""Train the character-level PII tagger and tag texts of any length using overlapping windows."""

import functools
import itertools
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flagfall.llm.pii import network
from flagfall.llm.pii.examples import Example
from flagfall.llm.pii.patterns import PII_KINDS, Span
from flagfall.llm.support.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from flagfall.llm.support.learning import Weights, optimize_adamw
from flagfall.llm.support.text import all_characters, to_code_points, get_lengths

# Each window supplies the scores for its core. A context margin on each side overlaps the adjacent cores.
CORE, MARGIN = 200, 24
WINDOW_BATCH_SIZE = 1000
TRAINING_WIDTH, TRAINING_WINDOWS = 80, 48

OUTSIDE_TAG = 0
# Shorter spans cannot be a valid address or number of any supported PII kind.
MIN_SPAN_LENGTH = 6

BLANK, OTHER, DIGIT, FOREIGN_LETTER = range(4)
VOCAB_CHARS = string.ascii_lowercase + string.punctuation


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF with a few thousand weights. Tag k + 1 corresponds to ``PII_KINDS[k]``."""

    weights: Weights

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        hidden_size: int = 8,
        steps: int = 500,
        seed: int = 0,
    ) -> "Tagger":
        """Train on windows sampled at random offsets, so the model also learns spans truncated by a window."""
        symbols, starts, _ = _encode_and_pad(
            [example.text for example in examples] or [""], alignment=1
        )
        tags = np.zeros(len(symbols), np.uint8)
        for start, example in zip(starts, examples, strict=False):
            for span in example.spans:
                tags[start + span.start : start + span.end] = (
                    PII_KINDS.index(span.kind) + 1
                )

        rng = np.random.default_rng(seed)
        weights = network.init_weights(
            _init_embeddings(rng), hidden_size, len(PII_KINDS) + 1, rng
        )

        def compute_gradients(_: int) -> Weights:
            positions = np.arange(TRAINING_WIDTH)[:, None] + rng.integers(
                0, len(symbols), TRAINING_WINDOWS
            )
            positions %= len(symbols)
            return network.loss_and_gradients(
                weights, symbols[positions], tags[positions]
            )[1]

        optimize_adamw(weights, compute_gradients, steps, rate=0.02)
        return cls(weights)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text. Results are independent of the other texts in the batch.

        Each window is decoded separately. Wherever any window predicts a PII tag, the core scores are
        concatenated and decoded again as one sequence, so a span may cross any number of windows.
        """
        symbols, starts, core_indices = _encode_and_pad(texts, alignment=CORE)
        scores, candidate_mask = self._decode_windows(symbols, core_indices)
        tags = self._reconcile(scores, candidate_mask)

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for run_start, run_end in itertools.pairwise(
            np.flatnonzero(changes(tags)).tolist()
        ):
            if tags[run_start] != OUTSIDE_TAG:
                text_index = int(np.searchsorted(starts, run_end)) - 1
                text = texts[text_index]
                offset = int(starts[text_index])
                value = text[run_start - offset : run_end - offset].strip()
                if len(value) >= MIN_SPAN_LENGTH:
                    start = text.index(value, run_start - offset)
                    spans_by_text[text_index].append(
                        Span(PII_KINDS[tags[run_start] - 1], start, start + len(value))
                    )
        return spans_by_text

    def _decode_windows(
        self, symbols: np.ndarray, core_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return emission scores shaped (position in core, tag, core) and a mask of positions tagged by any window."""
        transitions = self.weights["transitions"]
        scores = np.zeros((CORE, len(transitions), len(symbols) // CORE), np.float32)
        candidate_mask = np.zeros(len(symbols), bool)
        for batch in np.array_split(
            core_indices, len(core_indices) // WINDOW_BATCH_SIZE + 1
        ):
            positions = np.arange(-MARGIN, CORE + MARGIN)[:, None] + batch * CORE
            emissions = network.compute_emissions(self.weights, symbols[positions])
            scores[:, :, batch] = emissions[MARGIN:-MARGIN]
            candidate_mask[
                positions[network.viterbi_decode(emissions, transitions) != OUTSIDE_TAG]
            ] = True
        candidate_mask.reshape(-1, CORE)[
            np.setdiff1d(np.arange(scores.shape[2]), core_indices)
        ] = False
        return scores, candidate_mask

    def _reconcile(self, scores: np.ndarray, candidate_mask: np.ndarray) -> np.ndarray:
        """Viterbi-decode each run of candidate positions as one sequence, batching runs of similar length."""
        tags = np.zeros(len(candidate_mask), np.uint8)
        starts, ends = find_true_runs(candidate_mask)
        widths = 2 ** np.ceil(np.log2(ends - starts)).astype(int)
        for width in np.unique(widths):
            positions = np.arange(width)[:, None] + starts[widths == width]
            in_run = positions < ends[widths == width]
            padded = np.full((*positions.shape, scores.shape[1]), -np.inf)
            padded[:, :, OUTSIDE_TAG] = 0
            padded[in_run] = scores[
                positions[in_run] % CORE, :, positions[in_run] // CORE
            ]
            tags[positions[in_run]] = network.viterbi_decode(
                padded.swapaxes(1, 2), self.weights["transitions"]
            )[in_run]
        return tags


def _encode_and_pad(
    texts: Sequence[str], alignment: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blank-padded symbol ids, each text's start offset, and the indices of aligned blocks with text."""
    gap_blocks = -(-MARGIN // alignment)
    block_counts = -(-get_lengths(texts) // alignment)
    padded = [
        text.ljust(size)
        for text, size in zip(
            texts, (block_counts + gap_blocks) * alignment, strict=True
        )
    ]
    symbols = _build_symbol_table().take(
        to_code_points("".join([" " * gap_blocks * alignment, *padded]))
    )
    start_blocks = lengths_to_offsets(block_counts + gap_blocks)[:-1] + gap_blocks
    return symbols, start_blocks * alignment, concat_ranges(start_blocks, block_counts)


@functools.cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol id. The mapping is case-insensitive, and all digits share one id."""
    characters = all_characters()
    table = np.full(len(characters), OTHER, np.uint8)
    table[np.strings.isspace(characters)] = BLANK
    table[np.strings.isdecimal(characters)] = DIGIT
    table[np.strings.isalpha(characters)] = FOREIGN_LETTER
    for case_variant in (VOCAB_CHARS, VOCAB_CHARS.upper()):
        table[to_code_points(case_variant)] = (
            FOREIGN_LETTER + 1 + np.arange(len(VOCAB_CHARS))
        )
    return table


def _init_embeddings(rng: np.random.Generator, embedding_dim: int = 7) -> np.ndarray:
    """Initialize all letters to the same embedding, so the model learns a value's format before its spelling."""
    embeddings = rng.normal(
        0, 1, (embedding_dim, FOREIGN_LETTER + 1 + len(VOCAB_CHARS))
    )
    embeddings[:, FOREIGN_LETTER : FOREIGN_LETTER + 1 + len(string.ascii_lowercase)] = (
        embeddings[:, [FOREIGN_LETTER]]
    )
    return embeddings
