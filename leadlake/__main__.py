from leadlake.cli import main

main()
