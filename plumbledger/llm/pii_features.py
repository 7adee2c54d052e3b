"""Build the CRF graph for PII labelling: tokens, their features and their skip edges."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbledger.llm.arrays import segment_ids, run_bounds
from plumbledger.llm.skip_chain import Graph
from plumbledger.llm.words import all_characters, code_points, split_by_class

# English, German, French and Spanish words that signal PII or rule it out.
LEXICON = {
    "title": "mr mrs ms miss dr prof herr herrn frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hi hello regards sincerely liebe lieber hallo bonjour cher chère hola",
    "naming": "name named surname signed author patient nom appelle nombre llamo heiße",
    "secret": "password passwd pwd passphrase token secret key apikey passwort contraseña clave",
    "copula": "is was by ist est es",
    "street after": "street road avenue lane drive boulevard straße strasse weg platz allee",
    "street before": "rue chemin calle avenida plaza",
    "plain": """the a an and or of to in on at for with from this that it we you he she they i not
        all sir madam team customer everyone world der die das und den von zu mit le la les et de
        des du un une el los las y en que""",
}
SHAPES = [
    "none",
    "lower",
    "capitalised",
    "upper",
    "digits",
    "postcode",
    "number",
    "mixed",
    "code",
]
KINDS = [*SHAPES, *LEXICON]

# Gaps between tokens are classified by their first non-space character.
GAPS = ["\n", " ", ".", ",", ":", "=", "@", "-_'’", '"', "other"]
JOINED = len(GAPS)

# Each feature template combines token kinds (k) and preceding gaps (g) at relative offsets.
TEMPLATES = [
    "",
    "k0 g0 g1",
    "k-1 g0 k0",
    "k0 g1 k1",
    "k-2 k-1 g0 k0",
    "k-3 k-2 k-1 k0",
    "k0 g1 k1 k2",
    "k0 k1 k2 k3",
]
_SIZES = {"k": len(KINDS), "g": len(GAPS) + 1}
N_FEATURES = sum(math.prod(_SIZES[part[0]] for part in t.split()) for t in TEMPLATES)

_CUE_KIND_IDS = [
    KINDS.index(kind) for kind in ("title", "greeting", "naming", "secret")
]
_MENTION_KIND_IDS = [
    KINDS.index(kind) for kind in ("capitalised", "upper", "mixed", "code")
]
_STREET_KIND_IDS = [KINDS.index(kind) for kind in ("street after", "street before")]
_CONTEXT_WINDOW = 3
_STREET_CONTEXT_WINDOW = 5

# Padding tokens stop features and belief propagation messages from leaking between adjacent texts.
_PADDING = 8


class Tokens(NamedTuple):
    """Each token's row index, code point offsets within that row, and graph node.

    `has_evidence` is true if a cue or street word appears near the token or near a similar token.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    node: np.ndarray
    opens_line: np.ndarray
    has_evidence: np.ndarray


def token_classes() -> np.ndarray:
    """Return a mask of the code points that make up tokens: letters and digits."""
    return np.strings.isalnum(all_characters())


def build_token_graph(texts: pa.Array, classes: np.ndarray) -> tuple[Tokens, Graph]:
    """Tokenize a batch and build its graph: a linear chain plus cued and uncued skip edges."""
    words = split_by_class(texts, classes)
    distinct, word_indices = words.distinct()
    row = segment_ids(words.bounds)
    node = np.arange(len(row)) + _PADDING * (row + 1)
    kinds, gaps = np.zeros((2, len(row) + _PADDING * (len(texts) + 1)), np.int32)
    kinds[node] = _classify_tokens(distinct).take(word_indices)
    gaps[node[1:]] = _classify_gaps(
        code_points(texts)[0], words.ends[:-1], words.starts[1:]
    )
    gaps[1:] *= kinds[:-1] != 0

    is_joined = gaps == JOINED
    is_mention = np.isin(kinds, _MENTION_KIND_IDS) | is_joined | np.roll(is_joined, -1)
    is_cued = _dilate_mask(np.isin(kinds, _CUE_KIND_IDS), range(1, _CONTEXT_WINDOW + 1))
    mentions = np.flatnonzero(is_mention.take(node))
    groups = row[mentions] << 32 | _similarity_keys(words.spelled.take(mentions))
    skip_edges = _build_skip_edges(node[mentions], groups, is_cued)

    has_evidence = is_cued | _dilate_mask(
        np.isin(kinds, _STREET_KIND_IDS),
        range(-_CONTEXT_WINDOW, _STREET_CONTEXT_WINDOW + 1),
    )
    has_evidence[skip_edges[0][1]] = True
    start, end = np.stack([words.starts, words.ends]) - words.text_bounds.take(row)
    tokens = Tokens(
        row, start, end, node, gaps.take(node) == 0, has_evidence.take(node)
    )
    return tokens, Graph(
        _extract_features(kinds, gaps), [(slice(None, -1), slice(1, None)), *skip_edges]
    )


def _dilate_mask(mask: np.ndarray, offsets: range) -> np.ndarray:
    return np.any([np.roll(mask, offset) for offset in offsets], axis=0)


def _classify_tokens(words: pa.Array) -> np.ndarray:
    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    lowered = pc.utf8_lower(words)
    length = pc.utf8_length(words).to_numpy()
    is_number = to_mask(pc.utf8_is_digit(words))
    is_mixed = ~to_mask(pc.utf8_is_alpha(words))
    shapes = {
        "postcode": is_number & (length == 5),
        "digits": is_number & (length < 5),
        "number": is_number,
        "code": is_mixed & (length >= 8),
        "mixed": is_mixed,
        "upper": to_mask(pc.utf8_is_upper(words)) & (length > 1),
        "capitalised": to_mask(pc.not_equal(words, lowered)),
    }
    shape = np.select(
        list(shapes.values()), list(map(KINDS.index, shapes)), KINDS.index("lower")
    )
    kind_by_word = {
        word: KINDS.index(kind)
        for kind, text in LEXICON.items()
        for word in text.split()
    }
    kind = pa.array(kind_by_word.values()).take(
        pc.index_in(lowered, pa.array(kind_by_word.keys()))
    )
    return pc.coalesce(kind, shape).to_numpy()


def _classify_gaps(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    gaps = np.full(len(starts), GAPS.index(" "))
    nontrivial = np.flatnonzero((ends - starts != 1) | (codes.take(starts) != ord(" ")))
    starts = starts[nontrivial]
    ends = ends[nontrivial]
    first_char = codes[np.minimum(starts + (codes[starts] == ord(" ")), ends - 1)]
    gap_masks = [
        np.isin(first_char, list(map(ord, characters))) for characters in GAPS[:-1]
    ]
    is_joined = (ends - starts == 1) & np.isin(first_char, list(map(ord, "._@")))
    conditions = [codes[ends - 1] == ord("\n"), is_joined, *gap_masks]
    gaps[nontrivial] = np.select(
        conditions, [0, JOINED, *range(len(gap_masks))], GAPS.index("other")
    )
    return gaps


def _extract_features(kinds: np.ndarray, gaps: np.ndarray) -> list[np.ndarray]:
    features, offset = [], 0
    for template in TEMPLATES:
        ids, size = np.zeros_like(kinds), 1
        for part in template.split():
            ids *= _SIZES[part[0]]
            ids += np.roll(kinds if part[0] == "k" else gaps, -int(part[1:]))
            size *= _SIZES[part[0]]
        features.append(ids + offset)
        offset += size
    return features


def _similarity_keys(words: pa.Array) -> np.ndarray:
    """Assign the same key to tokens that differ only in case, accents or digits after letters."""
    decomposed = pc.utf8_normalize(pc.utf8_lower(words), "NFKD")
    stems = pc.replace_substring_regex(decomposed, r"\pM|(\pL)[0-9]{1,4}$", r"\1")
    return pc.dictionary_encode(stems).indices.to_numpy()


def _build_skip_edges(
    nodes: np.ndarray, groups: np.ndarray, is_cued: np.ndarray
) -> list[tuple]:
    """Link each mention to its group's anchor, forming a star graph rather than a clique.

    The anchor is the group's first cued mention, or its first mention if none is cued.
    """
    order = np.lexsort([~is_cued[nodes], groups])
    nodes, bounds = nodes[order], run_bounds(groups[order])
    anchors = nodes[bounds[segment_ids(bounds)]]
    edge_masks = (anchors != nodes) & np.stack([is_cued[anchors], ~is_cued[anchors]])
    return [(anchors[mask], nodes[mask]) for mask in edge_masks]
