"""Query plans: reports and analyses built from the operators, and the jobs that run them."""
