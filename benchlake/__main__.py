from benchlake.cli import main

main()
