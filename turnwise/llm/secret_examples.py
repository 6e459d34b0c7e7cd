"""Synthetic training data for the secret tagger: corpus text injected with random credentials and hard negatives.

Real secrets should never be stored as training data. All values here are randomly generated and grant no access.
"""

import random
import string
from dataclasses import dataclass, field

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Well-known prefixes that identify a token's issuer.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "ASIA",
)

_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "pass",
        "passphrase",
        "DB_PASSWORD",
        "secret",
        "client_secret",
        "SECRET_KEY",
    ),
    *(
        "token",
        "auth_token",
        "ACCESS_TOKEN",
        "api_key",
        "apiKey",
        "api-key",
        "private_key",
        "credentials",
    ),
)
_NON_SECRET_NAMES = (
    *(
        "name",
        "user",
        "username",
        "host",
        "url",
        "path",
        "version",
        "id",
        "request_id",
        "date",
        "email",
        "title",
    ),
    *(
        "timeout",
        "MAX_LENGTH",
        "token_count",
        "password_hint",
        "region",
        "color",
        "phone",
        "mode",
        "class",
        "type",
    ),
)

# Templates that assign a {value} to a {name}.
_ASSIGNMENT_TEMPLATES = (
    *(
        "{name}={value}",
        "{name} = {value}",
        '{name} = "{value}"',
        "{name}='{value}'",
        "{name}: {value}",
    ),
    *(
        '"{name}": "{value}",',
        "export {name}={value}",
        "--{name} {value}",
        "{name} => '{value}'",
    ),
    '{name} := "{value}";',
)
_SECRET_TEMPLATES = (
    *(
        "Authorization: Bearer {value}",
        "Authorization: Basic {value}",
        "postgres://{word}:{value}@db.example.com/app",
    ),
    *("the password is {value}", "my key is {value}", "with the token {value}"),
)
_DIGEST_TEMPLATES = (
    "commit {value}",
    "sha256: {value}",
    "checksum = {value}",
    'etag: "{value}"',
    "md5 {value}",
)
_PROSE_TEMPLATES = (
    *(
        "the password is {word}",
        "my key is {word}",
        "with the token {word}",
        "a secret {word}",
        "the bearer of {word}",
    ),
    *(
        "password = None",
        "token = ${{TOKEN}}",
        'secret = ""',
        "api_key = os.environ",
        "pass {word}",
        "key {word}",
    ),
)


@dataclass
class Example:
    """A text labeled with its secret spans, as (start, end) code point offsets."""

    path: str
    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)


def make_synthetic_example(excerpt: str, seed: int) -> Example:
    """Generate a short file from the excerpt's words, with one or two secrets and three hard negatives."""
    draw = random.Random(seed)
    words = excerpt.split() or ["example"]
    is_config = draw.random() < 0.3
    example = Example(
        draw.choice(
            ("", "app.env", "main.py", "app.yaml")
            if is_config
            else ("", "", "notes.md")
        )
    )
    generators = [_make_secret] * draw.randint(1, 2) + [_make_hard_negative] * 3
    draw.shuffle(generators)
    for i, generator in enumerate(generators):
        if not is_config:
            example.text += " ".join(words[5 * i : 5 * i + 5]) + draw.choice("  \n")
        template, value = generator(draw, words)
        names = _SECRET_NAMES if generator is _make_secret else _NON_SECRET_NAMES
        prefix, _, suffix = template.format(
            name=draw.choice(names), word=_random_word(draw, words), value="\0"
        ).partition("\0")
        start = len(example.text) + len(prefix)
        if generator is _make_secret:
            example.spans.append((start, start + len(value)))
        example.text += (
            prefix
            + value
            + suffix
            + ("\n" if is_config else draw.choice((" ", " ", ". ", ", ", "\n")))
        )
    return example


def _make_secret(draw: random.Random, words: list[str]) -> tuple[str, str]:
    key = draw.choice(
        [
            draw.choice(_TOKEN_PREFIXES) + _random_string(draw, _ALPHANUMERIC, 20, 48),
            draw.choice(_TOKEN_PREFIXES)
            + _random_string(draw, _ALPHANUMERIC + "_-", 20, 48)
            + draw.choice(_ALPHANUMERIC),
            _random_string(draw, _ALPHANUMERIC, 20, 64),
            draw.choice(_ALPHANUMERIC)
            + _random_string(draw, _ALPHANUMERIC + "+/", 30, 60)
            + draw.choice(("Q", "A=", "g==")),
            ".".join(
                prefix + _random_string(draw, _ALPHANUMERIC, 16, 44)
                for prefix in ("eyJ", "eyJ", "")
            ),
        ]
    )
    if draw.random() < 0.25:
        return draw.choice(("{value}", "{value}", '"{value}"', "('{value}')")), key
    password = draw.choice(
        [
            _random_string(draw, _ALPHANUMERIC, 8, 18) + draw.choice(string.digits),
            _random_string(draw, _ALPHANUMERIC, 3, 8)
            + draw.choice("!#$%&*")
            + _random_string(draw, _ALPHANUMERIC, 3, 8)
            + "7",
            _random_word(draw, words).capitalize()
            + _random_string(draw, string.digits, 2, 4),
            _random_string(draw, draw.choice((_HEX, _HEX.upper())), 20, 64),
        ]
    )
    return draw.choice(_ASSIGNMENT_TEMPLATES + _SECRET_TEMPLATES), draw.choice(
        (key, password)
    )


def _make_hard_negative(draw: random.Random, words: list[str]) -> tuple[str, str]:
    sample = draw.random()
    if sample < 0.15:
        return draw.choice(_PROSE_TEMPLATES), ""
    if sample < 0.25:
        return draw.choice(_DIGEST_TEMPLATES), _random_string(draw, _HEX, 7, 64)
    first, second, third = (_random_word(draw, words) for _ in range(3))
    numbers = [str(draw.randrange(256)) for _ in range(4)]
    value = draw.choice(
        [
            f"{first}.{numbers[0]}@mail{numbers[1]}.example.com",
            f"https://{first}.example.org/{second}/{numbers[0]}?page={numbers[1]}",
            f"/usr/{first}/{second}_{third}.txt",
            f"{first}{second.capitalize()}{third.capitalize()}",
            f"{first}_{second}_{third}".upper(),
            f"{first}{second}{third}",
            f"{first}{numbers[0]}",
            f"{draw.choice((first, first.upper()))}{draw.choice(string.punctuation) * draw.randint(2, 3)}",
            ".".join(numbers[: draw.randint(2, 4)]),
            f"+{numbers[0]} ({numbers[1]}) {numbers[2]}-{_random_string(draw, string.digits, 4, 4)}",
            f"20{numbers[0][-2:]}-01-{numbers[1][-2:]}T10:30:00Z",
            _random_string(draw, string.digits, 1, 19),
            "-".join(_random_string(draw, _HEX, n, n) for n in (8, 4, 4, 4, 12)),
        ]
    )
    return draw.choice(_ASSIGNMENT_TEMPLATES) if sample < 0.55 else "{value}", value


def _random_word(draw: random.Random, words: list[str]) -> str:
    return "".join(filter(str.isalpha, draw.choice(words)))[:16].lower() or "example"


def _random_string(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))
