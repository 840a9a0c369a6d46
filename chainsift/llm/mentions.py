"""Build the tagger's mention graph from tokenised text: nodes, features and skip edges."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainsift.llm.identifier_patterns import find_pattern_spans
from chainsift.llm.portions import EncodedWords

PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|«»“”‘’"
# Context window: token offsets, relative to a node, that provide its features.
OFFSETS = (-2, -1, 0, 1)

# Cue words that signal nearby personal data; the first three groups signal names.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme sr sra señor señora",
    "greeting": "dear hello hi regards sincerely hallo bonjour hola",
    "role": "name author contact signed written patient customer",
    "password": "password passwd passphrase pwd",
    "secret": "secret token apikey api_key bearer credential",
    "dial": "tel phone telephone telefon call fax mobile",
    "copula": "is = by",
}
_NAME_CUES = 3
# Words common in prose about secrets. They get their own shape so the tagger can weight them.
REMARKS = (
    "a an the this that your my our his her their its not no too very also now still never always "
    "only then being what when for to in on at of with must should can will was has required "
    "optional needed missing empty wrong correct incorrect valid invalid expired weak strong set "
    "reset changed stored saved sent used shown hidden hashed encrypted case-sensitive"
).split()
# Shape patterns for tokens that are not purely alphabetic; the first match takes precedence.
_SHAPE_PATTERNS = {
    "mailbox": r"[^@]+@[^@.]+\.[^@]+",
    "assignment": r"(?i:[\w.-]{0,40}(?:password|passwd|pwd|secret|token|_key)\W?[=:].+)",
    "vendor_key": r"A[KS]IA[A-Z0-9]{16}|(?:gh[pousr]_|sk[-_]|xox[abprs]-|AIza)[\w-]{20,}",
    "three_groups": r"\d{3}[-.]\d{2,3}[-.]\d{4}",
    "two_groups": r"\d{3}-\d{4}",
    "country_code": r"\+\d{1,3}",
    "three_digits": r"\d{3}",
    "four_digits": r"\d{4}",
    "figure": r"[\d\W]+",
    "mixture": r"(?=\D*\d)\S{8,}",
}
_SHAPE_REGEX = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in _SHAPE_PATTERNS.items()),
    re.DOTALL,
)
_WORD_SHAPES = ("lower", "remark", "short_mixture", "capitalised", "upper", "initial")
_SHAPES = ("gap", *_WORD_SHAPES, "checked_number", *_SHAPE_PATTERNS)
_LOWER, _REMARK, _SHORT_MIXTURE, _CAPITALISED, _UPPER, _INITIAL = range(1, 7)
_ENDINGS = (",;", ".!?", ":", ")>")
_CUE_WORDS = {
    word: code for code, words in enumerate(CUES.values(), 1) for word in words.split()
}

# A token's *kind* encodes its shape, cue and trailing punctuation; kind 0 is padding between texts.
KIND_AXES = (len(_SHAPES), len(CUES) + 1, len(_ENDINGS) + 1)


def _value_key(token: str) -> str:
    """Return the entity key of a non-name token, prefixed so "baker" and "Baker" do not collide."""
    return "=" + (re.sub(r"\W", "", re.split("[=:]", token)[-1]) or token)


def _classify_token(token: str) -> tuple[int, str | None]:
    """Return the shape of a non-alphabetic token and the entity key used to match its repeats."""
    if not (match := _SHAPE_REGEX.fullmatch(token)):
        name = re.sub("['’]s$", "", token)
        is_name = name[:1].isupper() and re.sub("['’-]", "", name).isalpha()
        if is_name:
            return _CAPITALISED, name.lower()
        return _SHORT_MIXTURE if re.search(r"\d", token) else _LOWER, _value_key(token)
    shape_name = match.lastgroup
    if shape_name == "mailbox":
        names = re.findall(r"[^\W\d_]{4,}", token.partition("@")[0].lower())
        return _SHAPES.index(shape_name), names[-1] if names else None
    if shape_name == "figure" and any(
        end - start == len(token) for _, start, end in find_pattern_spans(token)
    ):
        shape_name = "checked_number"
    key = _value_key(token)
    return _SHAPES.index(shape_name), (
        key if len(key) > 7 or shape_name == "assignment" else None
    )


def _lookup_codes(words: pa.Array, code_by_word: dict[str, int]) -> np.ndarray:
    indices = pc.fill_null(
        pc.index_in(words, pa.array(list(code_by_word))), -1
    ).to_numpy()
    return np.array([*code_by_word.values(), 0])[indices]


def _encode_vocabulary(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.utf8_trim(vocabulary, PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)
    is_plain_word, is_title, is_upper = [
        predicate(trimmed).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    # A long uppercase token may be an API key that happens to contain no digits.
    is_plain_word = is_plain_word & ~(
        is_upper & (pc.binary_length(trimmed).to_numpy() >= 20)
    )
    is_initial = is_upper & (pc.utf8_length(trimmed).to_numpy() == 1)
    is_remark = _lookup_codes(trimmed, dict.fromkeys(REMARKS, 1)) > 0
    shape_masks = {
        _INITIAL: is_initial,
        _CAPITALISED: is_title,
        _UPPER: is_upper,
        _REMARK: is_remark,
    }
    shapes = np.select(list(shape_masks.values()), list(shape_masks), _LOWER)
    classified = [
        _classify_token(token) for token in trimmed.filter(~is_plain_word).to_pylist()
    ]
    shapes[~is_plain_word] = [shape for shape, _ in classified]
    cues = _lookup_codes(lowercased, _CUE_WORDS)
    ending_codes = {
        char: code for code, group in enumerate(_ENDINGS, 1) for char in group
    }
    endings = _lookup_codes(pc.utf8_slice_codeunits(vocabulary, -1), ending_codes)
    keys = pc.if_else(
        is_title | is_upper, lowercased, pc.utf8_replace_slice(trimmed, 0, 0, "=")
    )
    keys = pc.if_else((cues == 0) & ~is_initial, keys, None)
    keys = pc.replace_with_mask(
        keys, ~is_plain_word, pa.array([k for _, k in classified], pa.string())
    )
    key_ids = pc.fill_null(keys.dictionary_encode().indices, -1).to_numpy()
    return np.ravel_multi_index((shapes, cues, endings), KIND_AXES), key_ids


def _merge_copulas(token_kinds: np.ndarray) -> None:
    """Re-encode the "is" in "password is" as "password:" in place, since features are additive."""
    _, cues, endings = np.indices(KIND_AXES).reshape(len(KIND_AXES), -1)
    password_cue = _CUE_WORDS["password"]
    colon = _ENDINGS.index(":") + 1
    positions = (
        np.flatnonzero(((cues == password_cue) & (endings == 0))[token_kinds]) + 1
    )
    positions = positions[cues[token_kinds[positions]] == _CUE_WORDS["is"]]
    token_kinds[positions] = np.ravel_multi_index(
        (_LOWER, password_cue, colon), KIND_AXES
    )


def _detect_cues(token_kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the capitalised tokens and of the tokens cued as a name or secret.

    A name is cued if it follows a cue word, is part of an email address, or precedes a bracketed
    one. A secret is cued if a cue word is at one of the ``OFFSETS`` or, as in an assignment, within
    the token itself.
    """
    shapes, cues, endings = np.indices(KIND_AXES).reshape(len(KIND_AXES), -1)

    def matches_at(kind_mask: np.ndarray, *offsets: int) -> np.ndarray:
        token_mask = kind_mask[token_kinds]
        return np.any([np.roll(token_mask, -offset) for offset in offsets], axis=0)

    is_email, is_assignment = [
        shapes == _SHAPES.index(name) for name in ("mailbox", "assignment")
    ]
    is_capitalised = matches_at(np.isin(shapes, (_CAPITALISED, _UPPER, _INITIAL)), 0)
    has_name_cue = matches_at((cues > 0) & (cues <= _NAME_CUES), -2, -1)
    has_name_cue |= matches_at(is_email & (endings == len(_ENDINGS)), 1, 2)
    is_secret_cue = np.isin(cues, (_CUE_WORDS["password"], _CUE_WORDS["secret"]))
    has_secret_cue = matches_at(is_secret_cue, *filter(None, OFFSETS))
    return is_capitalised, has_name_cue & is_capitalised | has_secret_cue | matches_at(
        is_email | is_assignment, 0
    )


def _context_features(
    token_kinds: np.ndarray, is_capitalised: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the token kinds at each node's ``OFFSETS``; name parts share the full name's context."""
    shapes, cues, endings = np.indices(KIND_AXES).reshape(len(KIND_AXES), -1)
    is_name_part = is_capitalised & (cues == 0)[token_kinds]
    can_continue = is_name_part & ((endings == 0) | (shapes == _INITIAL))[token_kinds]
    span_starts = np.flatnonzero(~(is_name_part & np.roll(can_continue, 1)))
    next_span = span_starts.searchsorted(nodes, "right")
    origins = {-1: span_starts[next_span - 1], 0: nodes, 1: span_starts[next_span] - 1}
    return np.array(
        [token_kinds[origins[np.sign(offset)] + offset] for offset in OFFSETS]
    )


def _expand_connected(mask: np.ndarray, *groupings: np.ndarray) -> np.ndarray:
    """Expand ``mask`` to all items reachable through shared groups, visiting each group once."""
    mask, stack, group_indexes = mask.copy(), np.flatnonzero(mask).tolist(), []
    for groups in groupings:
        order = groups.argsort()
        group_indexes.append((groups, order, groups[order], set()))
    while stack:
        item = stack.pop()
        for groups, order, sorted_groups, visited in group_indexes:
            if (group := groups[item]) not in visited:
                visited.add(group)
                members = order[slice(*sorted_groups.searchsorted((group, group + 1)))]
                stack += members[~mask[members]].tolist()
                mask[members] = True
    return mask


@dataclass(frozen=True)
class MentionGraph:
    """A linear chain of nodes over a batch of texts, with links between mentions of an entity.

    Mentions refer to the same entity if they match ignoring case, punctuation and possessives; an
    email address matches on the name it contains. ``later`` holds each repeat mention, and
    ``earlier`` the corresponding first mention in the same text.

    Candidates for labelling are tokens with a special shape and cued (``announced``) tokens, plus,
    transitively, their repeats and any capitalised run that contains one. Each span of other
    tokens, like the padding between texts, collapses into one ``fixed`` node. ``words`` holds each
    candidate node's token index, and ``context`` the token kinds at its ``OFFSETS``. ``owners``
    holds each node's text index, or -1 for the first node. A text's last node is always fixed.
    """

    words: np.ndarray
    owners: np.ndarray
    fixed: np.ndarray
    announced: np.ndarray
    context: np.ndarray
    earlier: np.ndarray
    later: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> Self:
        """Build the mention graph for a batch of encoded texts."""
        kinds, keys = _encode_vocabulary(words.vocabulary)
        text_ids = words.owners
        padding = max(map(abs, OFFSETS))
        positions = np.arange(len(text_ids)) + padding * (text_ids + 1)
        token_kinds = np.zeros(
            len(text_ids) + padding * (len(words.bounds) + 1), np.int32
        )
        token_kinds[positions] = kinds[words.codes]
        _merge_copulas(token_kinds)
        is_candidate = token_kinds >= np.ravel_multi_index(
            (_SHAPES.index("checked_number"), 0, 0), KIND_AXES
        )
        is_capitalised, is_cued = _detect_cues(token_kinds)
        run_ids = np.cumsum(~(is_capitalised & np.roll(is_capitalised, 1)))
        is_cued = np.isin(run_ids, run_ids[is_cued])
        token_keys = keys[words.codes]
        is_relevant = (is_candidate | is_capitalised | is_cued)[positions]
        selected = np.flatnonzero(
            is_relevant | np.isin(token_keys, token_keys[is_relevant])
        )
        token_keys = token_keys[selected]
        mentions = positions[selected]
        # Tokens without a key each get a unique entity id.
        entities = np.where(
            token_keys >= 0, text_ids[selected] * len(keys) + token_keys, -mentions
        )
        is_candidate[mentions] = _expand_connected(
            (is_candidate | is_cued)[mentions], entities, run_ids[mentions]
        )
        nodes = np.flatnonzero(is_candidate | np.append(True, is_candidate[:-1]))
        entities = entities[is_candidate[mentions]]
        mentions = mentions[is_candidate[mentions]]
        _, first_indices, inverse = np.unique(
            entities, return_index=True, return_inverse=True
        )
        mention_nodes = np.searchsorted(nodes, mentions)
        token_ranks = np.searchsorted(positions, nodes, "right")
        first_nodes = mention_nodes[first_indices[inverse]]
        return cls(
            words=np.searchsorted(positions, nodes),
            owners=np.append(-1, text_ids)[token_ranks],
            fixed=~is_candidate[nodes],
            announced=is_cued[nodes],
            context=_context_features(token_kinds, is_capitalised, nodes),
            earlier=first_nodes[first_nodes < mention_nodes],
            later=mention_nodes[first_nodes < mention_nodes],
        )

    def part(self, node_mask: np.ndarray) -> Self:
        """Return the subgraph for ``node_mask``, which must select the first node and whole texts."""
        new_indices = np.cumsum(node_mask) - 1
        edge_mask = node_mask[self.later]
        columns = self.words, self.owners, self.fixed, self.announced, self.context
        edges = new_indices[self.earlier[edge_mask]], new_indices[self.later[edge_mask]]
        return type(self)(*[column[..., node_mask] for column in columns], *edges)

    def skip_edges(self, uncertainty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return edges from each entity's *hub* to its other mentions, keeping the edge count linear.

        The hub is the cued mention with the lowest ``uncertainty``.
        """
        first_nodes = np.unique(self.earlier)
        entities = np.append(first_nodes, self.earlier)
        mentions = np.append(first_nodes, self.later)
        order = np.lexsort(
            (mentions, uncertainty[mentions], ~self.announced[mentions], entities)
        )
        entities = entities[order]
        mentions = mentions[order]
        hubs = mentions[np.searchsorted(entities, entities)]
        return hubs[hubs != mentions], mentions[hubs != mentions]
