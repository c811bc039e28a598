"""Labelled findings that the secret filter is trained on.

All keys, passwords and identifiers here are made up: they are drawn at random
in the shapes that credentials and their usual look-alikes have.
"""

from __future__ import annotations

import random
import string

HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits
BASE64 = ALNUM + "+/"

#: Alphabet, length and prefix of generated credentials.
SECRETS = [
    (HEX, 32, ""), (HEX, 40, ""), (HEX, 64, ""), (ALNUM, 20, ""), (ALNUM, 32, ""), (ALNUM, 48, ""), (BASE64, 40, ""), (BASE64, 64, ""),
    (ALNUM + "!%&*#?", 12, ""), (ALNUM + "!%&*#?", 18, ""),
]

#: The same for keys whose published prefix tells what they are, wherever they stand.
KNOWN_KEYS = [
    (string.ascii_uppercase + string.digits, 16, "AKIA"), (string.ascii_uppercase + string.digits, 16, "ASIA"), (ALNUM, 36, "ghp_"), (ALNUM, 36, "gho_"),
    (ALNUM, 24, "sk_live_"), (ALNUM + "-_", 35, "AIza"), (ALNUM + "-_", 20, "glpat-"),
]

#: What stands before a real credential.
SECRET_CONTEXTS = [
    'token = "', "token: ", 'api_key = "', "api-key: ", "apikey=", 'secret = "', "client_secret: ", 'password = "', "passwd=", "pwd: ",
    "Authorization: Bearer ", 'private_key = "', "access_key=", 'TOKEN = "', 'auth_token: "', "credentials: ",
]

#: What stands before passwords, and before ordinary words too.
PASSWORD_CONTEXTS = ["the password is ", "my password: ", "password=", "passwd: ", "pwd=", "the secret is ", 'password = "', "the token is ", "the key is "]

#: URLs of these kinds hold a user and a password before the host.
SCHEMES = ["postgres", "postgresql", "mysql", "mongodb", "redis", "amqp", "https", "ftp"]

#: What stands before harmless values of the same shapes.
HARMLESS_CONTEXTS = [
    "commit ", "sha256: ", "sha1 = ", "md5: ", "checksum=", "digest: ", "uuid: ", 'id = "', "revision ", "etag: ", "integrity=", "build ",
    "see ", "version ", "image: ", "order ", "file ", "the ", "and ", "trace_id=", "cache_key: ",
]

WORDS = (
    "access account action admin album answer archive article author balance between button calendar camera category change chapter child "
    "city client cloud column comment common company config connection content country customer data default description detail device "
    "display document download editor element email error event example export factory feature field filter folder format function gallery "
    "general group handler header history image import index information input internet item journal language letter level library light "
    "list local location manager market member message method minute model module mountain music name network number object office option "
    "order package page paper parent password people picture player point position price product profile program project property public "
    "question reader record region report request resource response result river school screen search section server service session "
    "setting simple source station status street string student style subject summer system table target template test text thing time "
    "title token tools topic transfer travel update user value version village water window winter world writer yellow your"
).split()

PATHS = ["src/settings.py", "deploy/app.env", "notes.txt", "web", "mail", ""]
TEST_PATHS = ["tests/fixtures.json", "docs/example.md", "samples/demo.env"]


def labelled_findings(count: int = 3_000, seed: int = 5) -> list[tuple[str, int, int, str, int]]:
    """``count`` findings as text, start, end, path and label (1: a credential), the same in every run."""
    draw = random.Random(seed)
    pick, found = draw.choice, []

    def random_text(words: int) -> str:
        return " ".join(pick(WORDS) for _ in range(words))

    def generated() -> str:
        letters, length, prefix = pick(SECRETS)
        value = "".join(pick(letters) for _ in range(length))
        return prefix + (value.upper() if letters == HEX and draw.random() < 0.2 else value)

    def placeholder() -> str:
        word = pick(["your", "my", "the", "example", "dummy", "insert", "change"])
        return pick([f"{word}_{pick(WORDS)}_{pick(WORDS)}_here1", "x" * draw.randint(16, 40), "<" + pick(WORDS) + "-0000>", "1234567890123456", "$" + "{" + pick(WORDS).upper() + "_KEY_1}"])

    def identifier() -> str:
        words = [pick(WORDS) for _ in range(draw.randint(2, 5))]
        camel = "".join(w.capitalize() for w in words)
        return pick(["_".join(words) + str(draw.randint(1, 99)), "-".join(words) + f"-{draw.randint(1, 2030)}", camel + str(draw.randint(1, 9)), "/".join(words) + f"/{draw.randint(1, 999)}", "".join(words)])

    def numeric() -> str:
        uuid = "-".join("".join(pick(HEX) for _ in range(n)) for n in (8, 4, 4, 4, 12))
        return pick([uuid, str(draw.randint(10**15, 10**19)), f"2024-{draw.randint(10, 12)}-{draw.randint(10, 28)}T10-20-30", "-".join(str(draw.randint(100, 9999)) for _ in range(5))])

    def password() -> str:
        word = pick(WORDS)
        return pick([
            pick([word, word.capitalize()]) + str(draw.randint(1, 2030)) + pick(["", "", "!", "x", "$"]),
            "".join(pick(ALNUM + "!%*#?") for _ in range(draw.randint(6, 14))),
        ])

    def known_key(longest: float = 1) -> str:
        kind = draw.random() * longest
        if kind < 0.12:  # chat tokens: two numbers and a key
            return "-".join([pick(["xoxb", "xoxp"]), *(str(draw.randint(10**10, 10**12)) for _ in range(draw.randint(1, 2))), "".join(pick(ALNUM) for _ in range(24))])
        if kind < 0.6:
            letters, length, prefix = pick(KNOWN_KEYS)
            return prefix + "".join(pick(letters) for _ in range(length))
        if kind < 0.8:
            return ".".join(start + "".join(pick(ALNUM + "-_") for _ in range(draw.randint(16, 90))) for start in ("eyJ", "eyJ", ""))
        name = pick(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY-----"
        lines = ["".join(pick(BASE64) for _ in range(64)) for _ in range(draw.randint(2, 26))]
        return "\n".join(["-----BEGIN " + name, *lines, "-----END " + name])

    for i in range(count):
        secret = i % 2 == 0
        end = pick(['"', '" ', " ", "\n", '";'])
        kind = draw.random()
        if secret and kind < 0.25:  # telling by itself
            value, context, path = known_key(), pick(HARMLESS_CONTEXTS + SECRET_CONTEXTS), pick(PATHS + TEST_PATHS)
        elif secret and kind < 0.35:
            value, context, path, end = password(), pick(SCHEMES) + "://" + pick(WORDS) + ":", pick(PATHS), "@" + pick(WORDS) + "/"
        elif secret and kind < 0.5:
            value, context, path = password(), pick(PASSWORD_CONTEXTS), pick(PATHS)
        elif not secret and kind < 0.12:  # prose about secrets, and stand-ins for them
            value, context, path, end = pick(WORDS), pick(PASSWORD_CONTEXTS), pick(PATHS + TEST_PATHS), pick([" ", ". ", "\n"])
        elif not secret and kind < 0.16:
            value, context, path, end = pick(["password", "pass", "secret", "<password>", "${PASSWORD}", "xxxxxx"]), pick(SCHEMES) + "://" + pick(WORDS) + ":", pick(PATHS + TEST_PATHS), "@" + pick(WORDS)
        elif not secret and kind < 0.2:
            value = known_key(0.8)  # no whole key block
            value, context, path = value[: max(8, len(value) - 7)] + pick(["EXAMPLE", "example", "xxxxxxx"]), pick(SECRET_CONTEXTS + HARMLESS_CONTEXTS), pick(PATHS + TEST_PATHS)
        elif secret:
            value, context, path = generated(), pick(SECRET_CONTEXTS), pick(PATHS)
        else:
            kind = draw.random()
            if kind < 0.3:
                value, context, path = generated(), pick(HARMLESS_CONTEXTS), pick(PATHS + TEST_PATHS)
            elif kind < 0.4:
                value, context, path = generated(), pick(SECRET_CONTEXTS) + "", pick(TEST_PATHS)
            elif kind < 0.6:
                value, context, path = placeholder(), pick(SECRET_CONTEXTS), pick(PATHS + TEST_PATHS)
            else:
                value, path = pick([identifier, identifier, numeric])(), pick(PATHS + TEST_PATHS)
                context = pick(HARMLESS_CONTEXTS * 3 + SECRET_CONTEXTS)
        before = random_text(draw.randint(0, 6)) + pick([" ", "\n", ", "]) + context
        after = end + random_text(draw.randint(0, 6))
        found.append((before + value + after, len(before), len(before) + len(value), path, int(secret)))
    return found
