"""The command line accepts each job's arguments."""

import pytest

from reviewprep.plans.cli import _parser


@pytest.mark.parametrize(
    "argv",
    [
        ["merge", "--reviews", "r/", "--items", "i/", "--out", "m/"],
        ["transform", "--merged", "m/", "--out", "c/", "--part", "3"],
        ["load", "--cleaned", "c/", "--out", "s/", "--reset"],
        ["split-dump", "--lines", "d/", "--out", "p/", "--size", "100"],
        ["stream", "--landing", "l/", "--items", "i/", "--out", "o/", "--checkpoint", "o/_c", "--once"],
        ["compact", "--table", "s/t", "--key", "user_id,asin", "--target", "s/t2"],
    ],
)
def test_commands_parse(argv):
    args = _parser().parse_args(argv)
    assert args.command == argv[0]


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        _parser().parse_args(["drop-everything"])
