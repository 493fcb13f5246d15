from keelworks.cli import main

main()
