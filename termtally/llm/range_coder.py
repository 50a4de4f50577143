"""Range coding of token id blocks with an adaptive mixture of order-0, order-1 and order-2 context models.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep
so that every operation is one vectorized NumPy call over thousands of lanes. The lanes share a model, which is reset
for each block and adapts to the steps already coded. Integer arithmetic keeps decoding deterministic across platforms.

Block layout (little-endian):

=================  ========================================================================================
header             ``TTRC``, then 32-bit integers: id count, CRC-32 of the ids, directory size
directory          deflated 32-bit integers: digit count per lane, then the delta-encoded distinct ids
digits             32-bit digits of each lane's encoded output, concatenated in lane order
trailer            CRC-32 of all preceding bytes
=================  ========================================================================================
"""

import struct
import zlib

import numpy as np

from termtally.errors import InvalidInputError

MAX_ID = (1 << 20) - 1

_MAGIC = b"TTRC"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")

# Avoid a power of two: that stride would cause cache conflicts between lanes within a step.
_LANE_LENGTH = 500
_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FULL_RANGE = (1 << 64) - 1

_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_N_GATES = 2 << 2 * _CONFIDENCE_BITS
_PAIR_SLOTS = 1 << 18
_PAIR_MULTIPLIER = 0x9E3779B1
_STEPS_PER_REFIT = 32


class _SymbolPredictor:
    """Tracks the recently dominant next symbol for each context, with a saturating confidence counter."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.symbols, self.trust = (
            self._found >> _CONFIDENCE_BITS,
            self._found & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero replaces the predicted symbol."""
        is_confident = self.trust > 0
        delta = (hits & (self.trust < _MAX_CONFIDENCE)).view(np.int8) - (
            is_confident > hits
        ).view(np.int8)
        self._entries[self._contexts] = (
            self._found
            + delta
            + (symbols - self.symbols << _CONFIDENCE_BITS) * ~is_confident
        )


class _MixtureModel:
    """Weighted mixture of order-0 symbol frequencies and the order-1 and order-2 predictions.

    Weights are selected by a *gate* (mixer context): the confidence of both predictors and whether they agree. They
    adapt to how often each component was correct under that gate. Probabilities are scaled by ``2 ** n_bits``.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = min(max(n_symbols.bit_length() + 3, 16), 22)
        self.n_bits = self._frequency_bits + _WEIGHT_BITS
        self._symbol_counts = np.ones(n_symbols, np.int64)
        self._outcome_counts = np.tile([8, 1, 1], (_N_GATES, 1))
        self._after_one = _SymbolPredictor(n_symbols)
        self._after_two = _SymbolPredictor(_PAIR_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._n_steps, self._recent = 0, []
        self._refit()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return, for each lane, the symbol whose interval contains the target."""
        order1 = self._after_one.symbols
        order2 = self._after_two.symbols
        order2_is_lower = order2 < order1
        order1_start = (
            self._weight * self._starts.take(order1) + self._mass_two * order2_is_lower
        )
        order2_start = (
            self._weight * self._starts.take(order2) + self._mass_one * ~order2_is_lower
        )
        order1_mass_below = np.minimum(
            np.maximum(targets, order1_start) - order1_start, self._mass_one
        )
        order2_mass_below = np.minimum(
            np.maximum(targets, order2_start) - order2_start, self._mass_two
        )
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._owners.take(
            ((targets - order1_mass_below - order2_mass_below) / self._weight).astype(
                np.int64
            )
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's current interval, and update the model for the next step."""
        order1 = self._after_one.symbols
        order2 = self._after_two.symbols
        indices = symbols.astype(np.int64)
        order1_hits = symbols == order1
        order2_hits = symbols == order2
        starts = self._mass_one * (symbols > order1) + self._mass_two * (
            symbols > order2
        )
        starts += self._weight * self._starts.take(indices)
        sizes = (
            self._weight * self._sizes.take(indices)
            + self._mass_one * order1_hits
            + self._mass_two * order2_hits
        )

        self._after_one.learn(symbols, order1_hits)
        self._after_two.learn(symbols, order2_hits)
        self._recent.append(
            (
                symbols,
                self._gates * 3
                + ((order1_hits | order2_hits).view(np.int8) + order2_hits),
            )
        )
        self._before_last, self._last = self._last, indices
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_REFIT == 0 or self._n_steps.bit_count() == 1:
            self._refit()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        order1, order2 = self._after_one, self._after_two
        order1.look_up(self._last)
        order2.look_up(
            (self._before_last * _PAIR_MULTIPLIER >> 14) + self._last & _PAIR_SLOTS - 1
        )
        self._gates = (order2.trust << _CONFIDENCE_BITS | order1.trust) << 1 | (
            order1.symbols == order2.symbols
        )
        self._weight, self._mass_one, self._mass_two = self._mixtures.take(
            self._gates, axis=1
        )

    def _refit(self) -> None:
        for counts, observations in zip(
            (self._symbol_counts, self._outcome_counts), zip(*self._recent)
        ):
            counts += np.bincount(
                np.concatenate(observations), minlength=counts.size
            ).reshape(counts.shape)
        self._recent, self._owners = [], None
        available_mass = (1 << self._frequency_bits) - len(self._symbol_counts)
        self._sizes = (
            1 + self._symbol_counts * available_mass // self._symbol_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        predictor_weights = (
            self._outcome_counts[:, 1:].T << _WEIGHT_BITS
        ) // self._outcome_counts.sum(axis=1)
        order0_weights = (1 << _WEIGHT_BITS) - predictor_weights.sum(axis=0)
        self._mixtures = np.ascontiguousarray(
            [order0_weights, *predictor_weights << self._frequency_bits], np.int32
        )


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _LANE_LENGTH), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    lanes: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (lane, step) array of ids by alphabet rank. Return the concatenated digits and their count per lane."""
    n_lanes, n_steps = lanes.shape
    ranks = np.zeros(alphabet[-1] + 1, np.int32)
    ranks[alphabet] = np.arange(len(alphabet))
    model = _MixtureModel(len(alphabet), n_lanes)
    n_digits = np.zeros(n_lanes, np.int64)
    lows, ranges = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, _FULL_RANGE, np.uint64
    )
    digits, carries = (
        np.zeros((n_steps + 1, n_lanes), dtype) for dtype in ("<u4", bool)
    )
    overflowed = np.zeros(n_lanes, bool)

    def emit_digits(lane_indices: np.ndarray) -> None:
        slots = n_digits[lane_indices] * n_lanes + lane_indices
        digits.ravel()[slots], carries.ravel()[slots] = (
            lows[lane_indices] >> _DIGIT_BITS,
            overflowed[lane_indices],
        )
        overflowed[lane_indices] = False
        n_digits[lane_indices] += 1
        lows[lane_indices] <<= _DIGIT_BITS
        ranges[lane_indices] <<= _DIGIT_BITS

    for symbols in map(ranks.take, lanes.T):
        starts, sizes = model.advance(symbols)
        ranges >>= model.n_bits
        starts *= ranges
        ranges *= sizes
        lows += starts
        overflowed |= lows < starts
        emit_digits(np.flatnonzero(ranges <= _DIGIT_MASK))
    # Flush the coders. Rounding the lower bound up to a single digit keeps it within the range.
    lows += _DIGIT_MASK
    overflowed |= lows < _DIGIT_MASK
    emit_digits(np.arange(n_lanes))

    is_used = np.arange(n_digits.max()) < n_digits[:, None]
    encoded, carry_flags = (
        buffer[: n_digits.max()].T[is_used] for buffer in (digits, carries)
    )
    carry_indices = np.flatnonzero(carry_flags) - 1
    while len(carry_indices):
        encoded[carry_indices] += 1
        carry_indices = carry_indices[encoded[carry_indices] == 0] - 1
    return encoded, n_digits


def _decode_lanes(
    digits: np.ndarray, n_digits: np.ndarray, n_steps: int, alphabet: np.ndarray
) -> np.ndarray:
    """Decode the digits into a (lane, step) array of ids."""
    digits = np.insert(digits, np.cumsum(n_digits), 0)
    cursors = np.cumsum(n_digits + 1) - n_digits
    offsets = digits[cursors - 1].astype(np.uint64) << _DIGIT_BITS | digits[cursors]
    model = _MixtureModel(len(alphabet), len(n_digits))
    ranges = np.full(len(n_digits), _FULL_RANGE, np.uint64)
    lanes = np.empty((len(n_digits), n_steps), "<u4")
    for ids in lanes.T:
        ranges >>= model.n_bits
        symbols = model.symbols_at((offsets // ranges).astype(np.int32))
        ids[:] = alphabet.take(symbols)
        starts, sizes = model.advance(symbols)
        offsets -= starts * ranges
        ranges *= sizes
        renorm_lanes = np.flatnonzero(ranges <= _DIGIT_MASK)
        cursors[renorm_lanes] = next_cursors = cursors[renorm_lanes] + 1
        offsets[renorm_lanes] = (
            offsets[renorm_lanes] << _DIGIT_BITS | digits[next_cursors]
        )
        ranges[renorm_lanes] <<= _DIGIT_BITS
    return lanes


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more ids, each at most ``MAX_ID``, into a self-contained block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids) or ids.max() > MAX_ID:
        raise InvalidInputError(
            f"a block takes at least one id, and none above {MAX_ID}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    padded = np.pad(ids, (0, n_lanes * n_steps - len(ids)), "edge")
    digits, n_digits = _encode_lanes(padded.reshape(n_lanes, n_steps), alphabet)
    directory = zlib.compress(
        np.concatenate([n_digits, np.diff(alphabet, prepend=0)]).astype("<u4"), level=1
    )
    body = (
        _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), len(directory))
        + directory
        + digits.tobytes()
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raise ``InvalidInputError`` if the block is corrupt."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
        raise InvalidInputError("a block of token ids is damaged")
    _, n_ids, checksum, directory_size = _HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    directory = np.frombuffer(
        zlib.decompress(body[_HEADER.size : _HEADER.size + directory_size]), "<u4"
    )
    n_digits = directory[:n_lanes].astype(np.int64)
    alphabet = np.cumsum(directory[n_lanes:]).astype("<u4")
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + directory_size)
    ids = _decode_lanes(digits, n_digits, n_steps, alphabet).ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise InvalidInputError(
            "a block of token ids does not decode to the ids that were written"
        )
    return ids
