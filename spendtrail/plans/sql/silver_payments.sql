SELECT * EXCLUDE (k) FROM silver_pagamento
