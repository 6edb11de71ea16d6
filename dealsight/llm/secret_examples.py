"""Labelled findings to train the secret scanner on. All credentials here are made up at random."""

from __future__ import annotations

import random

# What stands before a real credential, and before strings that only look like one.
CREDENTIAL_LEADS = ['token = "', "password=", 'api_key: "', "secret=", "Authorization: Bearer ", "export ACCESS_KEY=",
                    'client_secret = "', "passwd: ", "private key ", "auth_token="]
PASSWORD_LEADS = ["password=", 'password = "', "password: ", 'passwd: "', "DB_PASSWORD=", '"pwd": "', "pass: ", "secret=", "token: ",
                  "passphrase: ", "passphrase = '"]
HARMLESS_LEADS = ["commit ", "sha256:", "sha1 ", "md5 ", "checksum ", "etag ", "revision ", "uuid ", "id=", "order ",
                  "build ", "digest ", "file ", "version "]
ADDRESS_LEADS = ["postgres://app:", "https://ann:", "mysql://root:", "redis://:", "amqp://worker:", "mongodb+srv://admin:"]
EMBEDDED_LEADS = ["data:image/png;base64,", "url(data:font/woff2;base64,", 'src="data:image/jpeg;base64,']
REAL_PATHS = ["src/app/settings.py", "deploy/production.env", "notes", "web", "src3", "config/server.yaml"]
TRIAL_PATHS = ["tests/fixtures/keys.txt", "docs/example.md", "samples/demo.env", "test/mock_settings.py"]
PATHS = REAL_PATHS + TRIAL_PATHS  # real credentials turn up under both
PLACEHOLDERS = ["your_api_key_here_1", "xxxxxxxxxxxx1234", "example-token-123456", "insert_password_2_here",
                "changeme-password-1", "000000000000000a"]
# What stands after a credential's name without being one: code, references, types and masks.
STAND_INS = ["None", "null", "true", "false", "string", "str", "required", "optional", "undefined", "<password>", "<your token>",
             "${DB_PASSWORD}", "$TOKEN", "{{ secret }}", "%s", "%(password)s", "********", "xxxxxxxx", "[secret]", "changeme",
             "your_password", "your-token-here", "getpass()", 'os.environ["PASSWORD"]', "config.password", "self.token",
             "request.form['password']", "settings.SECRET_KEY", "input(", "[REDACTED]"]

HEX, UPPER, MIXED = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", \
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
MARKS = "!@#$%^&*?.+-_"


def example_findings(words: list[str], n: int = 6000, seed: int = 0) -> list[tuple[str, str, str, str, int]]:
    """``n`` findings: the text before, the finding, the text after, the path, and 1 for a real secret."""
    draw = random.Random(seed)

    def some(alphabet: str, *lengths: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.choice(lengths)))

    def prose(k: int) -> str:
        return " ".join(draw.choices(words, k=k))

    def password() -> str:
        """A password as people choose them: words with digits and marks, or a few random characters."""
        word = draw.choice([*words, "password", "secret"])
        return draw.choice([draw.choice([word, word.title()]) + some("0123456789", 1, 2, 3, 4) + some(MARKS, 0, 1, 2),
                            word.title() + some(MARKS, 1, 2), some(MIXED + MARKS, 5, 6, 8, 10, 12, 16), some("0123456789", 4, 6, 8)])

    def finding() -> tuple[str, str, str, int]:
        kind = draw.randrange(16)
        if kind == 14:
            return draw.choice(ADDRESS_LEADS), draw.choice([password(), draw.choice(words), some(MIXED, 16, 24, 32)]), draw.choice(PATHS), 1
        if kind == 15:  # embedded files and the hashes of packages
            if draw.random() < 0.5:
                return draw.choice(EMBEDDED_LEADS), some(MIXED + "+/", 40, 100, 400), draw.choice(PATHS), 0
            return draw.choice(['"integrity": "', 'integrity="', "integrity ", "--hash="]), \
                draw.choice(["sha512-", "sha384-", "sha256-"]) + some(MIXED + "+/", 43, 64, 86) + draw.choice(["", "=", "=="]), draw.choice(PATHS), 0
        if kind in (10, 11):
            return draw.choice(PASSWORD_LEADS), password(), draw.choice(PATHS), 1
        if kind == 12:  # passphrases, and single words where no prose can stand
            lead = draw.choice(PASSWORD_LEADS)
            between = draw.choice(["-", "_", ".", "", " "] if lead[-1] in "\"'" else ["-", "_", ".", ""])
            return lead, between.join(draw.choices(words, k=draw.choice([1, 3, 4, 5] if lead[-1] != " " else [3, 4, 5]))), \
                draw.choice(PATHS), 1
        if kind == 13:
            if draw.random() < 0.5:
                return draw.choice(PASSWORD_LEADS), draw.choice(STAND_INS), draw.choice(PATHS), 0
            word = draw.choice([draw.choice(words), draw.choice(["I", "a", "is", "it", "to", "no"])])
            return draw.choice([lead for lead in PASSWORD_LEADS if lead[-1] == " "]), draw.choice([word, word.title()]), \
                draw.choice(PATHS), 0
        if kind < 3:
            value = draw.choice([some(HEX, 16, 18, 24, 32, 40, 64), some(MIXED, 16, 20, 24, 32, 40), some(UPPER, 20, 32)])
            return draw.choice(CREDENTIAL_LEADS), value, draw.choice(PATHS), 1
        if kind == 3:  # key ids whose form alone tells
            return "", draw.choice(["AKIA" + some(UPPER, 16), "ghp_" + some(MIXED, 36), "sk_live_" + some(MIXED, 24)]), \
                draw.choice(PATHS), 1
        if kind == 4:
            few = "".join(draw.sample(HEX, draw.choice([1, 2, 3, 4])))  # typed in as a dummy, not drawn at random
            return draw.choice(CREDENTIAL_LEADS), some(few, 18, 32, 40), draw.choice(TRIAL_PATHS), 0
        if kind == 5:
            return draw.choice(HARMLESS_LEADS), some(HEX, 16, 32, 40, 64), draw.choice(PATHS), 0
        if kind == 6:
            return draw.choice(["", *HARMLESS_LEADS]), some("0123456789", 12, 13, 14, 16, 19), draw.choice(PATHS), 0
        if kind == 7:
            uuid = "-".join("".join(draw.choices(HEX, k=k)) for k in (8, 4, 4, 4, 12))
            return draw.choice(["", *HARMLESS_LEADS]), uuid, draw.choice(PATHS), 0
        if kind == 8:
            return draw.choice(CREDENTIAL_LEADS), draw.choice(PLACEHOLDERS), draw.choice(PATHS), 0
        name = draw.choice("-_/").join(draw.choices(words, k=3)) + str(draw.randrange(100))
        return draw.choice(["", "", *HARMLESS_LEADS]), name, draw.choice(PATHS), 0

    rows = []
    for _ in range(n):
        lead, value, path, real = finding()
        after = f"@{draw.choice(words)}.example" if lead in ADDRESS_LEADS else ""
        rows.append((f"{prose(4)} {lead}", value, f"{after} {prose(3)}", path, real))
    return rows
