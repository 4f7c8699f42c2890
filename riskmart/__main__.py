from riskmart.cli import main

main()
