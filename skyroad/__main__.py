"""``python -m skyroad <job> ...``: see :mod:`skyroad.cli`."""

from skyroad.cli import main

main()
