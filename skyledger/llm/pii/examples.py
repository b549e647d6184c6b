"""Generate labelled training examples by inserting synthetic mentions into text from an unlabelled corpus.

Each case introduces a value with a cue phrase that indicates its kind, and may repeat it without one. Hard negatives
teach the CRF that capitalization or a long number alone does not imply PII.
"""

import random
import re
import string
from collections.abc import Sequence

from skyledger.llm.pii.patterns import Span, passes_luhn

Example = tuple[str, list[Span]]
_Mention = tuple[str, str | None, str]

# Cue phrases for each PII kind, in English, German, French and Spanish.
_PHRASES = {
    "name": (
        *(
            "Mr. {}",
            "Mr {}",
            "Mrs. {}",
            "Mrs {}",
            "Ms. {}",
            "Ms {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
            "Dear {},",
        ),
        *(
            "my name is {}",
            "Name: {}",
            "Author: {}",
            "Regards, {}",
            "Sincerely, {}",
            "signed by {}",
        ),
        *("Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"),
    ),
    "phone": (
        "call {}",
        "call me at {}",
        "phone {}",
        "Phone: {}",
        "Tel. {}",
        "Tel: {}",
        "Mobile: {}",
        "Telefon {}",
    ),
    "card": (
        "card {}",
        "Card: {}",
        "card number {}",
        "Visa {}",
        "Kreditkarte {}",
        "tarjeta {}",
    ),
    "email": ("Email: {}", "email {}", "write to {}", "{}"),
    "ip": ("IP {}", "host {}", "{}", "{}"),
    "secret": (
        'token = "{}"',
        "token: {}",
        'api_key = "{}"',
        'secret = "{}"',
        "password: {}",
        "Bearer {}",
    ),
}
_PHRASE_PREFIXES = sorted(
    {phrase.partition("{}")[0] for phrases in _PHRASES.values() for phrase in phrases}
    - {""}
)
_PII_CUE_PATTERN = re.compile(
    rf"\b(?:{'|'.join(map(re.escape, _PHRASE_PREFIXES))})", re.IGNORECASE
)
_PLAIN_PHRASES = (
    "{}",
    "{}",
    "{},",
    "{}.",
    "and {}",
    "in {}",
    "with {}",
    "the {}",
    "is {}",
    "so. {}",
    "\n{}",
)
_FILLER = (
    "so the rest of this page goes on in plain words that tell nothing about anyone at all. "
    * 4
)


class _MentionGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.chance.choices(alphabet, k=self.chance.randint(min_length, max_length))
        )

    def _number(self, *formats: str) -> str:
        return re.sub(
            "9",
            lambda _: self.chance.choice(string.digits),
            self.chance.choice(formats),
        )

    def _word(self) -> str:
        syllables = (
            self._draw("bcdfghjklmnprstvwz", 1, 2) + self._draw("aeiou", 1, 1)
            for _ in range(4)
        )
        return "".join(syllables)[: self.chance.randint(3, 10)].title()

    def _mentions(
        self, kind: str | None, value: str, variants: Sequence[str] = ()
    ) -> list[_Mention]:
        repeats = self.chance.choices(
            [value, *variants], k=self.chance.choice((0, 0, 1, 1, 2, 3, 6))
        )
        first = (self.chance.choice(_PHRASES.get(kind, _PLAIN_PHRASES)), kind, value)
        return [
            first,
            *(
                (self.chance.choice(_PLAIN_PHRASES), kind, variant)
                for variant in repeats
            ),
        ]

    def _proper_noun(self, kind: str | None) -> list[_Mention]:
        parts = [self._word() for _ in range(self.chance.choice((1, 1, 2, 2, 2, 3)))]
        return self._mentions(
            kind,
            " ".join(parts),
            [parts[0], parts[-1], parts[-1].upper(), f"{parts[-1]}'s"],
        )

    def _phone(self) -> list[_Mention]:
        number = self._number(
            "999-999-9999", "(999) 999-9999", "999-9999", "0999 9999999", "999.999.9999"
        )
        variants = [number, re.sub(r"\D", "", number), number.split()[-1]]
        if self.chance.random() < 0.4 and len(variants[1]) >= 9:
            return [
                ("{}", "phone", f"+1 {number}"),
                ("{}", "phone", self.chance.choice(variants)),
            ]
        return self._mentions("phone", number, variants)

    def _card(self) -> list[_Mention]:
        number = self._number("9999999999999999", "9999-9999-9999-9999")
        if self.chance.random() < 0.5:
            return self._mentions("card", number, [number[-4:]])
        number = next(
            number[:-1] + digit
            for digit in string.digits
            if passes_luhn(number[:-1].replace("-", "") + digit)
        )
        return [("{}", "card", number), ("ending in {}", "card", number[-4:])]

    def _email(self) -> list[_Mention]:
        user = f"{self._word()}{self.chance.choice('._')}{self._word()}".lower()
        domain = self._word().lower()
        if self.chance.random() < 0.5:
            return self._mentions("email", f"{user}@{domain}.example", [user])
        at, dot = self.chance.choice(
            (("[at]", "."), ("(at)", "."), ("[at]", "[dot]"), ("(at)", "(dot)"))
        )
        return self._mentions(
            "email", f"{self.chance.choice((user, domain))}{at}{domain}{dot}example"
        )

    def _ip(self) -> list[_Mention]:
        groups = [self._draw("0123456789abcdef", 2, 4) for _ in range(6)]
        return self._mentions(
            "ip",
            ":".join(["2001:db8", *self.chance.choice((groups, ["", *groups[:2]]))]),
        )

    def _random_string(self, kind: str | None) -> list[_Mention]:
        alphabet = self.chance.choice(
            ("0123456789abcdef", string.ascii_letters + string.digits * 3)
        )
        return self._mentions(
            kind,
            self.chance.choice(("", "", "", "key_", "key-"))
            + self._draw(alphabet, 10, 48),
        )

    def _serial_number(self) -> list[_Mention]:
        return self._mentions(
            None,
            self._number(
                *("9" * size for size in (self.chance.randint(1, 20), 4, 7, 10, 16))
            ),
        )

    def _figure(self) -> list[_Mention]:
        formats = (
            "9999-99-99",
            "99.99.9999",
            "9.9",
            "9.99.9",
            "999-999",
            "99:99",
            "9,999",
            "v9.9",
            "999-9999",
            "999",
        )
        return self._mentions(None, self._number(*formats))

    def _heading(self) -> list[_Mention]:
        heading = self.chance.choice("  -").join(
            self._word() for _ in range(self.chance.randint(2, 6))
        )
        return self._mentions(None, self.chance.choice((heading, heading.upper())))

    def _file_name(self) -> list[_Mention]:
        return self._mentions(
            None, f"{self._word()}{self.chance.choice('._')}{self._word()}".lower()
        )

    def mentions(self) -> list[_Mention]:
        """Return the mentions from a random sample of PII and non-PII cases."""
        cases = [
            *map(self._proper_noun, ("name", "name", "name", None, None, None)),
            *map(self._random_string, ("secret", None)),
            *(self._phone(), self._card(), self._email(), self._ip()),
            *(
                self._serial_number(),
                self._serial_number(),
                self._figure(),
                self._heading(),
                self._file_name(),
            ),
        ]
        return [mention for case in self.chance.sample(cases, 6) for mention in case]


def generate_synthetic_examples(
    source_texts: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` examples by cycling through the source texts, padding short ones with filler.

    Texts that already contain a cue phrase are skipped, as the value after it would be labelled as non-PII.
    """
    generator, examples = _MentionGenerator(seed), []
    source_texts = [text for text in source_texts if not _PII_CUE_PATTERN.search(text)]
    for index in range(count):
        source_text = source_texts[index % len(source_texts)] if source_texts else ""
        words = f"{source_text} {_FILLER[len(source_text) :]}".split(" ")
        mentions = generator.mentions()
        generator.chance.shuffle(mentions)
        positions = sorted(generator.chance.choices(range(len(words)), k=len(mentions)))
        text, spans = "", []
        for (phrase, kind, value), previous, position in zip(
            mentions, [0, *positions], positions, strict=False
        ):
            prefix, suffix = phrase.split("{}")
            text += " ".join([*(words[previous:position] or ["and"]), prefix])
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix} "
        examples.append((text + " ".join(words[positions[-1] :]), spans))
    return examples
