from tariffmatch.cli import main

main()
