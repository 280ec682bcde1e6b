import sys

from posmart.cli import main

sys.exit(main())
