"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks of `BLOCK_IDS`. Each block starts from a fresh model and has its own
checksums, so it can be decoded independently. This also lets NumPy vectorize across thousands of
blocks: the last array axis has one entry (lane) per block, and each loop step codes one id per
lane. The decoder must predict sequentially. The encoder knows all ids up front, so it computes the
same predictions for a few whole blocks at a time, which fit in the CPU cache.

Block layout: CRC-32, header (`_HEADER_FORMAT`), delta-encoded distinct ids, range-coded payload.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

from plumbledger.errors import DataQualityError
from plumbledger.llm.arrays import lengths_to_bounds, run_start_mask

BLOCK_IDS = 4096

# Header fields: CRC-32 of the ids, id count, and size of the encoded alphabet in bytes.
_HEADER_FORMAT = "<IHI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Probabilities are scaled by 2 ** _SCALE_BITS. Renormalization widens a narrow range by one digit.
_SCALE_BITS = 22
_DIGIT_BITS = 32
_FULL_RANGE = 1 << 62
_RENORMALIZE_THRESHOLD = _FULL_RANGE >> _DIGIT_BITS
_MAX_DIGITS = BLOCK_IDS * (_SCALE_BITS + 1) // _DIGIT_BITS + 2

# Frequencies and mixing weights are re-estimated between these phases of a block.
_PHASES = [slice(*bounds) for bounds in pairwise([0, 32, 128, 512, 2048, BLOCK_IDS])]
_ORDER_2_BITS = 11
_N_MIXER_CONTEXTS = 8

_LANES_IN_CACHE = 32
_LANES_AT_ONCE = 1000
_LONG_GAP = 255


class CorruptBlockError(DataQualityError):
    """Raised when stored token ids do not match their checksum."""


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode unsigned ids into blocks of `BLOCK_IDS` ids; the last block may be shorter."""
    blocks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    serialized = []
    for group in (blocks[lanes] for lanes in _groups(len(blocks), _LANES_AT_ONCE)):
        alphabets = list(map(_alphabet, group))
        intervals = np.empty((2, BLOCK_IDS, len(group)), np.int32)
        for lanes in _groups(len(group), _LANES_IN_CACHE):
            _fill_intervals(group[lanes], alphabets[lanes], *intervals[:, :, lanes])
        serialized += map(_serialize_block, group, alphabets, _encode(*intervals))
    return serialized


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any blocks and concatenate their ids. Raises `CorruptBlockError` if one is corrupt."""
    if not blocks:
        return np.zeros(0, "<u4")
    checksums, lengths, alphabets, codes = zip(*map(_deserialize_block, blocks))
    rows = chain.from_iterable(
        _decode(codes[lanes], _MixtureModel(alphabets[lanes]))
        for lanes in _groups(len(blocks), _LANES_AT_ONCE)
    )
    ids = np.empty(sum(lengths), "<u4")
    parts = np.split(ids, np.cumsum(lengths[:-1], dtype=int))
    for part, row, alphabet, checksum in zip(parts, rows, alphabets, checksums):
        part[:] = alphabet.take(row[: len(part)])
        if zlib.crc32(part) != checksum:
            raise CorruptBlockError("a block decoded to other ids than were written")
    return ids


class _MixtureModel:
    """Models each lane's next-symbol probability as a weighted sum of three predictors.

    Order 0 uses the symbol frequencies in the block so far. Orders 1 and 2 predict the symbol that
    last followed the same one or two symbols. Their weights are their hit rates in the same mixer
    context, which encodes whether each was correct last time and whether they agree.
    """

    def __init__(self, alphabets: Sequence[np.ndarray]):
        self.lanes = len(alphabets)
        self._sizes = self._totals = np.array([len(alphabet) for alphabet in alphabets])
        self.first_symbol = lengths_to_bounds(self._sizes)[:-1]
        self._first_situation = np.arange(self.lanes) * _N_MIXER_CONTEXTS
        self._counts = np.ones(self._sizes.sum(), np.int32)
        self._tallies = np.zeros((self.lanes * _N_MIXER_CONTEXTS, 4), np.int64)
        self._estimate()

    def predict(self, order1: np.ndarray, order2: np.ndarray) -> None:
        """Mix the context table entries, each packed as `2 * symbol + previous hit flag`."""
        self._guess_one, self._guess_two = order1 >> 1, order2 >> 1
        self._situation = (
            (order1 & 1) * 4 + (order2 & 1) * 2 + (self._guess_one == self._guess_two)
        )
        weights = self._weights.take(self._first_situation + self._situation, axis=0)
        self._per_count, self._weight_one, self._weight_two = (
            weights[..., n] for n in range(3)
        )

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `point`.

        Subtracts the order-1 and order-2 weights, then looks up the order-0 symbol.
        """
        if self._symbol_of_count is None:
            symbols = np.arange(len(self._counts)) - np.repeat(
                self.first_symbol, self._sizes
            )
            self._symbol_of_count = np.repeat(symbols.astype(np.uint16), self._counts)
        start1 = (
            self._spans.take(self.first_symbol + self._guess_one) >> 16
        ) * self._per_count
        start2 = (
            self._spans.take(self.first_symbol + self._guess_two) >> 16
        ) * self._per_count
        start2 += self._weight_one * (self._guess_one <= self._guess_two)
        point = np.maximum(point - self._weight_two, np.minimum(point, start2))
        point = np.maximum(point - self._weight_one, np.minimum(point, start1))
        return self._symbol_of_count.take(self._first_count + point // self._per_count)

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the symbol's interval, and record which predictors hit."""
        span = self._spans.take(self.first_symbol + symbol)
        self.right_one, self.right_two = (
            symbol == self._guess_one,
            symbol == self._guess_two,
        )
        start = (span >> 16) * self._per_count
        start += self._weight_one * (symbol > self._guess_one)
        start += self._weight_two * (symbol > self._guess_two)
        size = (span & 0xFFFF) * self._per_count
        size += self._weight_one * self.right_one
        size += self._weight_two * self.right_two
        return start, size

    def outcome(self) -> np.ndarray:
        """Pack the last interval's mixer context and predictor hit flags into one integer."""
        return (self._situation * 2 + self.right_two) * 2 + self.right_one

    def learn(self, symbols: np.ndarray, outcomes: np.ndarray) -> None:
        """Update the frequencies and mixing weights from one phase's symbols and outcomes."""
        for lanes in _groups(self.lanes, _LANES_IN_CACHE):
            symbol_indices = symbols[:, lanes] + self.first_symbol[lanes]
            np.add.at(self._counts, symbol_indices.ravel(), np.int32(2))
            outcome_indices = outcomes[:, lanes] + 4 * self._first_situation[lanes]
            np.add.at(self._tallies.ravel(), outcome_indices.ravel(), 1)
        self._totals = self._totals + 2 * len(symbols)
        self._estimate()

    def _estimate(self) -> None:
        self._first_count = lengths_to_bounds(self._totals)[:-1]
        cumulative_counts = np.cumsum(self._counts, dtype=np.int32) - self._counts
        cumulative_counts -= np.repeat(self._first_count.astype(np.int32), self._sizes)
        self._spans = cumulative_counts << 16 | self._counts
        self._symbol_of_count = None

        _, order1_only, order2_only, both = self._tallies.T
        trials = self._tallies.sum(axis=1)
        # Smooth with extra trials so that every symbol keeps at least one count of probability.
        trials += trials // 64 + 2
        w1 = (order1_only << _SCALE_BITS) // trials
        w2 = (order2_only + both << _SCALE_BITS) // trials
        per_count = ((1 << _SCALE_BITS) - w1 - w2) // np.repeat(
            self._totals, _N_MIXER_CONTEXTS
        )
        # Pad to four columns: NumPy gathers rows of four values much faster than rows of three.
        self._weights = np.column_stack([per_count, w1, w2, np.zeros_like(w2)]).astype(
            np.int32
        )


class _ContextTables:
    """Decoder lookup tables of the symbol that last followed each order-1 and order-2 context."""

    def __init__(self, model: _MixtureModel):
        self._one = self._first_symbol = model.first_symbol
        self._two = self._first_pair = np.arange(model.lanes) << _ORDER_2_BITS
        self._after_one = np.zeros(model.first_symbol[-1] + BLOCK_IDS, np.uint16)
        self._after_two = np.zeros(model.lanes << _ORDER_2_BITS, np.uint16)
        self._previous = np.zeros(model.lanes, np.uint16)

    def recall(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries for both current contexts, packed for `_MixtureModel.predict`."""
        return self._after_one.take(self._one), self._after_two.take(self._two)

    def advance(
        self, symbol: np.ndarray, order1_hit: np.ndarray, order2_hit: np.ndarray
    ) -> None:
        """Store `symbol` under the current contexts, then advance to the contexts ending in it."""
        shifted = symbol + symbol
        self._after_one[self._one] = shifted + order1_hit
        self._after_two[self._two] = shifted + order2_hit
        self._one = self._first_symbol + symbol
        self._two = self._first_pair + _pair_context(self._previous, symbol)
        self._previous = symbol


def _groups(n_lanes: int, size: int) -> list[slice]:
    """Split lanes evenly into groups of about `size`; a small remainder would cost a full loop."""
    bounds = (
        np.linspace(0, n_lanes, max(1, round(n_lanes / size)) + 1).astype(int).tolist()
    )
    return [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]


def _pair_context(earlier: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return (earlier * 25173 + previous * 40503) >> (16 - _ORDER_2_BITS)


def _alphabet(block: np.ndarray) -> np.ndarray:
    """Return the block's sorted distinct ids. An id's symbol is its index in this array."""
    sorted_ids = np.sort(block.astype(np.uint32))
    return sorted_ids.compress(run_start_mask(sorted_ids))


def _fill_intervals(
    blocks: list[np.ndarray],
    alphabets: list[np.ndarray],
    starts: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Fill `starts` and `sizes` with each id's interval, padding both block ends with symbol 0."""
    padded = np.zeros((len(blocks), 2 + BLOCK_IDS), np.uint16)
    id_to_symbol = np.empty(
        max(int(alphabet[-1]) for alphabet in alphabets) + 1, np.uint16
    )
    for block, alphabet, row in zip(blocks, alphabets, padded[:, 2:]):
        id_to_symbol.put(alphabet, np.arange(len(alphabet), dtype=np.uint16))
        row[: len(block)] = id_to_symbol.take(block)
    earlier, previous, symbols = padded[:, :-2], padded[:, 1:-1], padded[:, 2:]
    entries = _context_predictions(previous, symbols), _context_predictions(
        _pair_context(earlier, previous), symbols
    )
    order1, order2, symbols = (rows.T.copy() for rows in (*entries, symbols))

    model = _MixtureModel(alphabets)
    for phase in _PHASES:
        model.predict(order1[phase], order2[phase])
        starts[phase], sizes[phase] = model.interval(symbols[phase])
        if phase.stop < BLOCK_IDS:
            model.learn(symbols[phase], model.outcome())


def _context_predictions(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute the decoder's table entry at each position, sorting to group equal contexts."""
    keys = contexts.astype(np.uint32) << 16 | np.arange(BLOCK_IDS, dtype=np.uint32)
    keys.sort()
    order = (keys & 0xFFFF) + BLOCK_IDS * np.arange(len(keys))[:, None]
    next_symbols = symbols.take(order)
    same_context = keys[:, 1:] ^ keys[:, :-1] <= 0xFFFF
    predictions, entries_by_position = np.zeros((2, *symbols.shape), np.uint16)
    predictions[:, 1:] = next_symbols[:, :-1] * same_context
    entries = predictions * 2
    entries[:, 1:] += (predictions == next_symbols)[:, :-1] & same_context
    entries_by_position.ravel()[order.ravel()] = entries.ravel()
    return entries_by_position


def _encode(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Range-encode each lane's intervals, deferring carry propagation until the end."""
    n_lanes = starts.shape[1]
    # Use one row per digit so that rows no lane reaches never consume physical memory.
    increments = np.zeros(_MAX_DIGITS * n_lanes, np.int64)
    cursor = n_lanes + np.arange(n_lanes)
    low = np.zeros_like(cursor)
    width = np.full_like(cursor, _FULL_RANGE)
    for start, size in zip(starts, sizes):
        unit = width >> _SCALE_BITS
        low += unit * start
        width = unit * size
        renorm = (width < _RENORMALIZE_THRESHOLD).nonzero()[0]
        pos = cursor[renorm]
        increments[pos], cursor[renorm], low[renorm] = low[renorm], pos + n_lanes, 0
        width[renorm] <<= _DIGIT_BITS
    increments[cursor] = low
    lengths = cursor // n_lanes + 1
    digits = increments.reshape(-1, n_lanes)[: lengths.max()]
    for lower, higher in pairwise(digits[::-1]):
        higher += lower >> _DIGIT_BITS
    return [code[:n] for code, n in zip(digits.T.astype("<u4", order="C"), lengths)]


def _decode(codes: Sequence[np.ndarray], model: _MixtureModel) -> Iterator[np.ndarray]:
    """Yield the decoded symbols for each lane."""
    digits = np.concatenate(codes)
    cursor = lengths_to_bounds(np.array([len(code) for code in codes]))[:-1] + 2
    offset = digits[cursor - 2].astype(np.int64) << _DIGIT_BITS | digits[cursor - 1]
    width = np.full_like(cursor, _FULL_RANGE)
    contexts = _ContextTables(model)
    symbols = np.zeros((BLOCK_IDS, model.lanes), np.uint16)
    outcomes = np.zeros((_PHASES[-1].start, model.lanes), np.uint8)
    for phase in _PHASES:
        for step in range(phase.start, phase.stop):
            model.predict(*contexts.recall())
            unit = width >> _SCALE_BITS
            symbols[step] = symbol = model.symbol_at((offset // unit).astype(np.int32))
            start, size = model.interval(symbol)
            contexts.advance(symbol, model.right_one, model.right_two)
            if step < len(outcomes):
                outcomes[step] = model.outcome()
            offset -= unit * start
            width = unit * size
            renorm = (width < _RENORMALIZE_THRESHOLD).nonzero()[0]
            pos = cursor[renorm]
            offset[renorm], cursor[renorm] = (
                offset[renorm] << _DIGIT_BITS | digits[pos],
                pos + 1,
            )
            width[renorm] <<= _DIGIT_BITS
        if phase.stop < BLOCK_IDS:
            model.learn(symbols[phase], outcomes[phase])
    for lanes in _groups(model.lanes, _LANES_IN_CACHE):
        yield from symbols[:, lanes].copy().T


def _serialize_block(ids: np.ndarray, alphabet: np.ndarray, code: np.ndarray) -> bytes:
    gaps = alphabet.astype(np.int64)
    gaps[1:] -= alphabet[:-1]
    n_escapes = gaps // _LONG_GAP
    ends = (n_escapes + 1).cumsum()
    gap_bytes = np.full(ends[-1], _LONG_GAP, np.uint8)
    gap_bytes[ends - 1] = gaps - n_escapes * _LONG_GAP
    header = struct.pack(
        _HEADER_FORMAT, zlib.crc32(ids.astype("<u4")), len(ids), len(gap_bytes)
    )
    body = b"".join([header, gap_bytes, code])
    return zlib.crc32(body).to_bytes(4, "little") + body


def _deserialize_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    body = block[4:]
    if len(body) < _HEADER_BYTES or int.from_bytes(block[:4], "little") != zlib.crc32(
        body
    ):
        raise CorruptBlockError("a block's bytes do not match its checksum")
    checksum, length, gaps_size = struct.unpack_from(_HEADER_FORMAT, body)
    gaps = np.frombuffer(body, np.uint8, gaps_size, _HEADER_BYTES)
    alphabet = gaps.cumsum(dtype="<u4").compress(gaps != _LONG_GAP)
    return (
        checksum,
        length,
        alphabet,
        np.frombuffer(body, "<u4", offset=_HEADER_BYTES + gaps_size),
    )
