from colophon.cli import main

main()
