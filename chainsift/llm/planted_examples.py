"""Generate synthetic training passages for the tagger without manual annotation.

Fake personal data and harmless look-alikes (hard negatives) are injected into corpus passages. The
labels are known by construction, and the surrounding words provide examples of ordinary text.
"""

import random
import string
from collections.abc import Sequence

from chainsift.llm.identifier_patterns import is_card
from chainsift.llm.mentions import CUES, REMARKS

# A passage as a list of (word, label) pairs.
Example = list[tuple[str, str]]

# Each entry is (label, first-mention templates, repeat-mention templates). Words with a {field}
# placeholder get the label, and a [cue] placeholder is replaced by a random cue word of that type.
_PHRASE_TEMPLATES = [
    (
        "name",
        "[title]. {last}|[title] {last}|[greeting] {last},",
        "{last}|{last}.|{last}'s|{loud}",
    ),
    (
        "name",
        "[title]. {first} {last}|[greeting], {first} {last}|my name is {first} {last}."
        "|[role]: {first} {last}|written by {first} {last},|{first} {last} <{mail}>",
        "{last}|{last},|{first} {last}|{first}|{loud}",
    ),
    (
        "name",
        "[title]. {first} {middle} {last}|[title]. {first} {initial}. {last}"
        "|[role]: {first} {middle} {last},|my name is {first} {middle} {last}."
        "|[greeting] {first} {middle} {second} {last},|{first} {middle} {last} <{mail}>"
        "|[title] {first} {middle} {second} {last}.|[title]. {initial}. {initial}. {last}",
        "{last}|{last}.|{first} {last}|{first} {middle} {last}|so. Then {last}|{loud}",
    ),
    (
        "name",
        "[title]. {last}|[title]. {first} {last}. So",
        "so. Then {last}|{last}. So",
    ),
    (
        "name",
        "{mail}|Write to {mail}|Paris {mail}|Paris. {mail}|The {mail}",
        "{mail}|{last}",
    ),
    (
        "secret",
        '[secret] = "{key}"|[secret]: {key}|the [secret] is {key}|password={key}',
        "{key}",
    ),
    (
        "secret",
        "[password]: {weak}|the [password] is {weak}|my [password] is {weak}.|[secret]: {weak}",
        "{weak}|{weak}.",
    ),
    (
        "secret",
        '[password] = "{weak}"|[password]: {weak},|[password]={weak}|[password] {short}'
        "|[password] is {weak},|[secret] is {short}|[password]: {4}|[password] is {3}{3}.",
        "",
    ),
    ("secret", "AKIA{code}|ghp_{key}{code}", ""),
    (
        "number",
        "({3}) {3}-{4}|+{1} ({3}) {3}-{4}|{3}-{3}-{4}|{3}.{3}.{4}|{card}|{ip}",
        "",
    ),
    ("number", "[dial] {3}-{4}|[dial]: {3} {3} {4}|[dial]: {3} {3}-{4}", ""),
    (
        "other",
        "[role] of {last}|[role] in {first} {last},|[role]. {last}|[greeting] from {last}"
        "|[role] it. {last}|[role], {last}|{last} {last} {last}",
        "{last}|{last},|{last}.|{first} {last}|{last}'s|{loud}",
    ),
    (
        "other",
        "[role] of {first} {middle} {last}|[role] in {first} {middle} {second} {last}."
        "|[greeting] from {first} {middle} {last},|[role] of {first} {last}",
        "{last}|{last}.|{first}|{first} {middle} {last}|so. Then {last}",
    ),
    ("other", "commit {key}|{key}|id = {key}|is {key}|{code}", "{key}"),
    (
        "other",
        "{3}|{4}|({3})|{3} {4}|pages {3}-{4}|{4}-{1}-{1}|{1}.{1}|{4}{4}{3}|+{1}|9{ip}",
        "",
    ),
    (
        "other",
        "the [secret] is|[greeting] there|[role] of|a [role].|[dial] us|x = y",
        "",
    ),
    (
        "other",
        "the [password] is {remark}|[password] is {remark}.|[password] {remark}|a [password]."
        "|[password]: {remark}|[secret] {remark}|the [secret] is {plain}|[password] {plain}",
        "{remark}",
    ),
    (
        "other",
        "the [secret] is {plain},|a [secret] {plain}|{plain} [password]",
        "{plain}|{plain}.",
    ),
]
_CONJUNCTION = ("and", "other")
_PHRASES_PER_PASSAGE = 4
_REPEATS = (0, 0, 1, 2, 3, 6, 12)


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def sample_chars(alphabet: str, count: int) -> str:
        return "".join(rng.choices(alphabet, k=count))

    first = sample_chars("aeiolmnrst", 5)
    last = sample_chars("aeioubdgkv", 7)
    card_prefix = sample_chars(string.digits, 15)
    plain = sample_chars(string.ascii_lowercase, rng.randint(3, 12))
    short = plain[:5] + sample_chars(string.digits, rng.randint(1, 2))
    key = sample_chars(string.ascii_letters + string.digits, rng.choice((8, 30))) + "a1"
    return {
        "first": first.title(),
        "middle": sample_chars("aeioucfhpw", 5).title(),
        "second": sample_chars("aeioucfhpw", 6).title(),
        "initial": sample_chars(string.ascii_uppercase, 1),
        "last": last.title(),
        "loud": last.upper(),
        "mail": f"{first}.{last}@example.org",
        "key": key,
        "plain": plain,
        "short": short,
        "weak": rng.choice((plain, plain, plain.title(), plain.upper(), short, key)),
        "remark": rng.choice(REMARKS),
        "code": sample_chars(string.ascii_uppercase + string.digits, 14) + "A1",
        "card": next(
            card_prefix + digit
            for digit in string.digits
            if is_card(card_prefix + digit)
        ),
        "ip": ".".join(str(rng.randrange(100, 256)) for _ in range(4)),
    } | {str(count): sample_chars(string.digits, count) for count in (1, 3, 4)}


def _fill_template(
    template: str, label: str, values: dict[str, str], rng: random.Random
) -> Example:
    words = []
    for word in template.split():
        word_label = (
            "mailbox" if "{mail}" in word else label if "{" in word else "other"
        )
        can_capitalise = not words or "[" in word
        for cue, choices in CUES.items():
            word = (
                word.replace(f"[{cue}]", rng.choice(choices.split()))
                if "[" in word
                else word
            )
        if can_capitalise and word.rstrip(".,:").isalpha() and rng.random() < 0.5:
            word = word.title()
        for field, value in values.items():
            word = word.replace(f"{{{field}}}", value)
        words.append((word, word_label))
    # Add a separator: in real text, a name is not directly followed by another capitalised word.
    return [*words, _CONJUNCTION] if template.endswith("}") else words


def _generate_filler(rng: random.Random) -> str:
    words = ["".join(rng.choices("aeinst", k=2)) for _ in range(80)]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, 80, 8)
    )


def generate_examples(passages: Sequence[str], count: int, seed: int) -> list[Example]:
    """Generate ``count`` labelled examples from ``passages``, using filler text once they run out."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        passage = passages[i] if i < len(passages) else _generate_filler(rng)
        segments = [[(word, "other")] for word in passage.split()]
        for label, intro_templates, repeat_templates in rng.sample(
            _PHRASE_TEMPLATES, _PHRASES_PER_PASSAGE
        ):
            values = _generate_fake_values(rng)
            repeats = rng.choices(repeat_templates.split("|"), k=rng.choice(_REPEATS))
            for template in [rng.choice(intro_templates.split("|")), *repeats]:
                segments.insert(
                    rng.randint(0, len(segments)),
                    _fill_template(template, label, values, rng),
                )
        # Real texts can end with these phrases, a case that random insertion would rarely cover.
        label, intro_templates, _ = rng.choice(_PHRASE_TEMPLATES)
        suffix = _fill_template(
            rng.choice(intro_templates.split("|")),
            label,
            _generate_fake_values(rng),
            rng,
        )
        segments.append(suffix[:-1] if suffix[-1] == _CONJUNCTION else suffix)
        examples.append([word for segment in segments for word in segment])
    return examples
