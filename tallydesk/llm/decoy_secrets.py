"""Generate synthetic training data for the secret tagger, since real credentials must not be stored as examples.

Random keys, passwords and similar-looking non-secret values are inserted into corpus passages and
small configuration snippets. The passages expose the tagger to typical corpus text.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from tallydesk.llm.secret_patterns import find_pattern_spans
from tallydesk.llm.tables import collect_training_sample

PASSAGE_CHARS = 90
HEX = "0123456789abcdef"
ALPHANUMERIC = ascii_letters + digits

# Prefixes of widely used key formats, and common names for secret and non-secret settings.
KEY_PREFIXES = "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza hf_ npm_ pypi- SG.".split()
PASSWORD_NAMES = "password passwd pwd pass passphrase db_password".split()
KEY_NAMES = """secret token key apikey api_key api-key access_key secret_key private_key client_secret auth auth_token
    access_token credential credentials""".split()
SECRET_NAMES = PASSWORD_NAMES + KEY_NAMES
NON_SECRET_NAMES = """id name user host port path url version mode level timeout size date color type email request_id
    user_id order file region max_tokens key_size token_type password_length""".split()
NON_SECRET_VALUES = "true false null none required default localhost utf8 sha256 x86_64 mp3 html5 3rd 1080p IPv6".split()
PUBLIC_ID_PREFIXES = (
    "watch?v= ?v= ?id= ?list= ?ref= ?p= embed/ video/ status/ d/ s/".split()
)
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "{} is {}",
)
KEY_CONTEXT_TEMPLATES = (
    "{0}",
    "{0}",
    "{0}.",
    "{0},",
    "({0})",
    '"{0}"',
    "Authorization: Bearer {0}",
    "Basic {0}",
)

_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "secrets": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def generate_synthetic_passages(
    docs_df: DataFrame, n_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``(text, secrets)`` from at most that many sampled document passages."""
    start = (
        pmod(xxhash64("doc_id"), greatest(length("text") - PASSAGE_CHARS, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = collect_training_sample(
        docs_df.select("doc_id", substring("text", start, PASSAGE_CHARS).alias("text")),
        n_examples,
    )
    passages = [
        row.text for row in sample if row.text and not find_pattern_spans(row.text)
    ] or [""]
    generator = _SyntheticSecretGenerator(Random(seed))
    rows = [generator.example(passages[i % len(passages)]) for i in range(n_examples)]
    # Pass the rows as an Arrow table to avoid starting a second pool of Python workers on every executor.
    return docs_df.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _EXAMPLE_TYPE))
    )


class _SyntheticSecretGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng

    def example(self, passage: str) -> tuple[str, list[tuple[int, int]]]:
        draw, secret = self._random.random(), ""
        if draw < 0.2:
            snippet = self._random.choice(KEY_CONTEXT_TEMPLATES).format(
                secret := self._key()
            )
        elif draw < 0.25:
            quoted_templates = [
                template
                for template in ASSIGNMENT_TEMPLATES
                if template.rstrip(",")[-1] in "'\""
            ]
            snippet = self._assignment(
                PASSWORD_NAMES,
                secret := "".join(self._spoken_words(3, 5)),
                quoted_templates,
            )
        elif draw < 0.42:
            snippet = self._assignment(
                SECRET_NAMES,
                secret := self._random.choice([self._key, self._password])(),
            )
        elif draw < 0.45:
            snippet = f"{self._word()}://{self._word()}:{(secret := self._password())}@{self._word()}.example/db"
        elif draw < 0.5:
            placeholder = self._random.choice(
                ["{0}", "<{0}>", "${{{1}}}", "[{1}]", "{0}.{0}()", "********"]
            )
            snippet = self._assignment(
                SECRET_NAMES, placeholder.format(self._word(), self._word().upper())
            )
        elif draw < 0.54:
            snippet = self._random.choice(SECRET_NAMES)
        elif draw < 0.66:
            snippet = self._random.choice(
                [self._identifier, self._identifier, self._link]
            )()
        else:
            snippet = (
                self._harmless()
                if draw < 0.88
                else self._assignment(NON_SECRET_NAMES, self._harmless())
            )

        prefix, suffix = self._surroundings(passage)
        start = len(prefix) + snippet.rindex(secret)
        return prefix + snippet + suffix, (
            [(start, start + len(secret))] if secret else []
        )

    def _surroundings(self, passage: str) -> tuple[str, str]:
        if self._random.random() < 0.2:
            previous_line, next_line = (
                self._assignment(NON_SECRET_NAMES, self._harmless()) for _ in range(2)
            )
            return f"{previous_line}\n", f"\n{next_line}"
        words = (
            passage.split(" ")
            if self._random.random() < 0.9
            else [self._prose_word() for _ in range(12)]
        )
        split_index = self._random.randint(0, len(words))
        return " ".join([*words[:split_index], ""]), " ".join(
            ["", *words[split_index:]]
        )

    def _assignment(
        self,
        names: list[str],
        value: str,
        templates: Sequence[str] = ASSIGNMENT_TEMPLATES,
    ) -> str:
        name = self._random.choice(["", "", f"{self._word()}_"]) + self._random.choice(
            names
        )
        return self._random.choice(templates).format(
            self._random.choice([name, name.upper()]), value
        )

    def _key(self) -> str:
        url_safe = ALPHANUMERIC + "-_"
        candidates = [
            self._random.choice(KEY_PREFIXES) + self._drawn(ALPHANUMERIC, 20, 48),
            self._random.choice(KEY_PREFIXES) + self._drawn(url_safe, 20, 48),
            f"xoxb-{self._drawn(digits, 10, 13)}-{self._drawn(digits, 10, 13)}-{self._drawn(ALPHANUMERIC, 24, 24)}",
            "eyJ" + ".".join(self._drawn(url_safe, 20, 50) for _ in range(3)),
            self._drawn(ALPHANUMERIC + "+/", 30, 64) + self._drawn("=", 0, 2),
            self._drawn(ALPHANUMERIC, 20, 64),
            self._drawn(ascii_uppercase + digits, 20, 32),
            self._drawn(self._random.choice([HEX, HEX.upper()]), 32, 64),
        ]
        return self._random.choice(candidates)

    def _password(self) -> str:
        word = self._random.choice([str.lower, str.title])(self._word())
        candidates = [
            self._drawn(ALPHANUMERIC, 8, 18),
            self._drawn(HEX, 12, 22),
            self._drawn(ALPHANUMERIC, 3, 8)
            + self._drawn("!#$%&*@", 1, 1)
            + self._drawn(ALPHANUMERIC, 3, 8),
            word + self._drawn(digits, 1, 4) + self._drawn("!", 0, 1),
        ]
        return self._random.choice(candidates)

    def _harmless(self) -> str:
        word = self._word
        number = lambda min_length, max_length: self._drawn(
            digits, min_length, max_length
        )
        candidates = [
            f"{word()}{self._drawn('._', 0, 1)}{number(0, 4)}@{word()}{number(0, 1)}.example.com",
            f"+{number(1, 2)} ({number(3, 3)}) {number(3, 3)}-{number(4, 4)}",
            ".".join(number(1, 3) for _ in range(self._random.randint(2, 4))),
            "-".join(self._drawn(HEX, size, size) for size in (8, 4, 4, 4, 12)),
            f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}T{number(2, 2)}:{number(2, 2)}:{number(2, 2)}Z",
            f"https://{word()}.example.org/{word()}/{word()}-{number(1, 6)}.html?page={number(1, 2)}",
            f"/{word()}/{word().title()}_{number(1, 8)}.{word()}",
            word()
            + "".join(word().title() for _ in range(self._random.randint(1, 5)))
            + number(0, 1),
            f"{word().upper()}{self._drawn('-_', 0, 1)}{self._random.choice([number(1, 6), word().upper()])}",
            self._random.choice(
                [number(1, 6), number(12, 20), f"#{self._drawn(HEX, 6, 6)}"]
            ),
            self._drawn(ascii_uppercase, 2, 2) + number(12, 22),
            self._random.choice([str.lower, str.title, str.upper])(
                self._drawn(ascii_lowercase, 10, 40)
            ),
            self._random.choice(NON_SECRET_VALUES),
            self._numbered_name(),
            " ".join(self._numbered_name() for _ in range(self._random.randint(1, 5))),
            self._drawn("éüñжд語文", 2, 60) + number(0, 4),
        ]
        return self._random.choice(candidates)

    def _identifier(self) -> str:
        """Generate a long source code identifier, optionally containing size or version numbers."""
        parts = [word.title() for word in self._spoken_words(2, 6)]
        for _ in range(self._random.randint(0, 2)):
            number = self._random.choice(["", "", "V"]) + self._drawn(digits, 1, 3)
            parts.insert(self._random.randint(1, len(parts)), number)
        name = self._random.choice([str, str.lower])(parts[0]) + "".join(parts[1:])
        member = (
            "".join(self._spoken_words(1, 1))
            + "".join(self._spoken_words(0, 1)).title()
        )
        templates = ["{0}", "{0}.{1}()", "{1}.{0}({1})", "new {0}();", "{1} = {0}()"]
        return self._random.choice(templates).format(name, member)

    def _link(self) -> str:
        """Generate a URL with a public ID that looks as random as a secret key."""
        host = (
            self._random.choice(["", "www."])
            + self._word()
            + self._random.choice([".com", ".org", ".be"])
        )
        return f"https://{host}/{self._random.choice(['', *PUBLIC_ID_PREFIXES])}{self._drawn(ALPHANUMERIC, 8, 16)}"

    def _spoken_words(self, min_words: int, max_words: int) -> list[str]:
        def generate_syllable() -> str:
            consonants = "bcdfghlmnprstvw"
            return (
                self._drawn(consonants, 0, 2)
                + self._drawn("aeiou", 1, 1)
                + self._drawn(consonants, 1, 1)
            )

        syllable_counts = [
            self._random.randint(1, 3)
            for _ in range(self._random.randint(min_words, max_words))
        ]
        return [
            "".join(generate_syllable() for _ in range(count))
            for count in syllable_counts
        ]

    def _numbered_name(self) -> str:
        """Generate a value like a username or model number, distinguishable from a password only by context."""
        letters = self._drawn(
            self._random.choice([ascii_lowercase, "abcdefg"]),
            1,
            self._random.choice([2, 9]),
        )
        cased = self._random.choice([str.lower, str.lower, str.title, str.upper])(
            letters
        )
        return (
            cased
            + self._drawn(digits, 1, 5)
            + self._random.choice(["", "", self._drawn(ascii_letters, 1, 2)])
        )

    def _prose_word(self) -> str:
        word = self._random.choice([str.lower, str.lower, str.title, str.upper])(
            self._word()
        )
        return word + self._random.choice(
            ["", "", "", ".", ",", "!!", "'s", self._drawn("#*$%&", 1, 1) * 3]
        )

    def _word(self) -> str:
        return self._drawn(ascii_lowercase, 2, 9)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )
