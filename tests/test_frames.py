import pytest

from logtally.functions.frames import decode_frame, encode_frame
from logtally.functions.messages import parse_message, render_message
from pyspark.sql import functions as F

# Frames as DataOutputStream.writeUTF writes them.
FRAMES = [
    ("INFO", 3, "00087b494e464f2c337d"),
    (None, 1, "00087b6e756c6c2c317d"),
    ("错误", 1, "000a7be99499e8afaf2c317d"),
    ("\u0000", 1, "00067bc0802c317d"),
    ("\U0001F600", 1, "000a7beda0bdedb8802c317d"),
]


@pytest.mark.parametrize("level, count, frame_hex", FRAMES)
def test_encode_and_decode_frames(spark, level, count, frame_hex):
    message = spark.range(1).select(render_message(F.lit(level).cast("string"), F.lit(count))).first()[0]
    assert encode_frame(message).hex() == frame_hex
    assert decode_frame(bytes.fromhex(frame_hex)) == message


@pytest.mark.parametrize("frame", [
    b"", b"\x00", b"\x00\x05abc",  # cut short
    b"\x00\x02\xc0\x41",            # broken two-byte sequence
    b"\x00\x04\xf0\x9f\x98\x80",    # four-byte UTF-8 is not modified UTF-8
    b"\x00\x01\x00",                # raw NUL
    b"\x00\x03\xed\xa0\xbd",        # lone surrogate
])
def test_unusable_frames(frame):
    assert decode_frame(frame) is None


def test_too_long_message_is_an_error():
    with pytest.raises(ValueError):
        encode_frame("x" * 65536)


# Messages the viewer receives and what it makes of them.
MESSAGES = [
    ("{INFO,3}", ("update", "INFO", 3)),
    ("x{A,1}{B,2}", ("update", "A", 1)),
    ("{,4}", ("update", "", 4)),
    ("{a}b,2}", ("update", "a}b", 2)),
    ("{A,+3}", ("update", "A", 3)),
    ("{A,-3}", ("update", "A", -3)),
    ("junk", ("no_match", None, None)),
    ("{a,b,3}", ("bad_count", None, None)),
    ("{A, 3}", ("bad_count", None, None)),
    ("{A,3.0}", ("bad_count", None, None)),
    ("{A,2147483648}", ("update", "A", 2147483648)),
    ("{A,99999999999999999999}", ("bad_count", None, None)),
    ("", ("no_match", None, None)),
]


def test_parse_messages(spark):
    df = spark.createDataFrame([(m,) for m, _ in MESSAGES], "message STRING")
    got = [tuple(r.p) for r in df.select(parse_message(F.col("message")).alias("p")).collect()]
    assert got == [e for _, e in MESSAGES]
