"""Table operators: change-log folding, business rules, reconciliation and checks."""
