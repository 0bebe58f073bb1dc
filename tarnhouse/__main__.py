import sys

from tarnhouse.cli import main

sys.exit(main())
