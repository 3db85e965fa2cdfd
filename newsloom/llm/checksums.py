"""Validators for checksums embedded in credentials. Each expects text that already matches the credential's format."""

import base64
import binascii
import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# The Bech32 checksum generator (BIP 173), and the initial value and polynomial of OpenPGP's CRC-24 (RFC 4880).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base-62 CRC-32 of the payload between them and the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Return whether a payment card number passes the Luhn (mod 10) check, ignoring non-digit characters."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_base58check(key: str) -> bool:
    """Return whether the last four decoded bytes equal the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Return whether the Bech32 checksum over the prefix and data is valid."""
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_armor_crc24(block: str) -> bool:
    """Return whether an OpenPGP armor block decodes and matches its CRC-24 line, which is optional in the standard."""
    lines = [
        line.strip()
        for line in block.splitlines()[1:-1]
        if ":" not in line and line.strip()
    ]
    expected_crc = (
        lines.pop()[1:]
        if lines and lines[-1].startswith("=") and len(lines[-1]) == 5
        else None
    )
    try:
        decoded = base64.b64decode("".join(lines), validate=True)
    except (binascii.Error, ValueError):
        return False
    crc = _CRC24_START
    for byte in decoded:
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ _CRC24_POLYNOMIAL * (crc >> 23)
    return bool(decoded) and expected_crc in (
        None,
        base64.b64encode(crc.to_bytes(3)).decode(),
    )
