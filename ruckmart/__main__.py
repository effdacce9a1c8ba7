import sys

from ruckmart.cli import main

sys.exit(main())
