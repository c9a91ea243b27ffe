"""Detect private keys and signed tokens from the structure of their decoded bytes."""

import base64
import json
import re

_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING = 16

# A letter for each ASN.1 tag that key formats use: integer, bit string, octet string, null,
# object identifier, sequence, and the optional fields 0 and 1.
_TAG_LETTERS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0x30: "s",
    0x81: "1",
    0xA0: "0",
    0xA1: "1",
}

# DER private key structures written in tag letters, with nested elements in angle brackets:
# PKCS #1 (RFC 8017), DSA, SEC 1 (RFC 5915), plain and encrypted PKCS #8 (RFC 5958), PKCS #12.
_KEY_STRUCTURE_PATTERNS = {
    "rsa_key": r"s<i{9}(s<.*>)?>",
    "dsa_key": r"s<i{6}>",
    "ec_key": r"s<io(0<.*>)?(1<b>)?>",
    "pkcs8_key": r"s<is<d.*>o(0<.*>)?1?>",
    "encrypted_key": r"s<s<ds<.*>>o>",
    "key_store": r"s<is<d0<o>>(s<.*>)?>",
}
_MIN_KEY_BYTES = 32
_OPENSSH_MAGIC = b"openssh-key-v1\0"


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any incomplete trailing byte."""
    valid_length = len(digits) - (len(digits) % 4 == 1)
    return base64.urlsafe_b64decode(digits[:valid_length] + "==")


def decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte size of the private key at the start of ``data``, or ``None``.

    Public keys, certificates and signatures have different structures and are not reported.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _parse_openssh_key_size(data)
        structure, size = _parse_der_structure(data, 0, len(data), 0)
    except ValueError:
        return None
    key_types = (
        name
        for name, pattern in _KEY_STRUCTURE_PATTERNS.items()
        if re.fullmatch(pattern, structure)
    )
    key_type = next(key_types, None)
    return (key_type, size) if key_type and size >= _MIN_KEY_BYTES else None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature size is valid for the algorithm in a JWS header (RFC 7515)."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    size = len(decode_base64(signature))
    match algorithm:
        case "HS256" | "HS384" | "HS512":
            return size * 8 == int(algorithm[2:])
        case "RS256" | "RS384" | "RS512" | "PS256" | "PS384" | "PS512":
            return size >= 128
        case "ES256" | "ES256K" | "ES384" | "ES512" | "EdDSA":
            return size in (64, 96, 114, 132)
    return False


def _parse_der_structure(
    data: bytes, start: int, limit: int, depth: int
) -> tuple[str, int]:
    """Return a DER element's tag structure and end offset. Its children must fill it exactly."""
    if start + 2 > limit or depth > _MAX_NESTING:
        raise ValueError("no element here")
    tag = data[start]
    length = data[start + 1]
    offset = start + 2
    if length >= 0x80:
        offset += length - 0x80
        length = int.from_bytes(data[start + 2 : offset], "big")
        if length < 0x80:
            raise ValueError("a length in more bytes than it needs")
    end = offset + length
    if end > limit:
        raise ValueError("an element longer than its parent")
    letter = _TAG_LETTERS.get(tag, "x")
    if not tag & _DER_CONSTRUCTED_BIT:
        return letter, end
    children = []
    while offset < end:
        child, offset = _parse_der_structure(data, offset, end, depth + 1)
        children.append(child)
    return f"{letter}<{''.join(children)}>", end


def _parse_openssh_key_size(data: bytes) -> int:
    """Return the byte size by skipping cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
            if offset > len(data):
                raise ValueError("a string longer than the key")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4], "big")
    if not n_keys:
        raise ValueError("no key")
    return skip_strings(offset + 4, n_keys + 1)
