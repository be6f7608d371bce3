import sys

from aspectflow.cli import main

sys.exit(main())
