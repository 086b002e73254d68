import sys

from dinelink.cli import main

sys.exit(main())
