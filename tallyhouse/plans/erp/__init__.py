"""ERP jobs: master data, order imports, the purchase workflow, audits and inventory."""
