SELECT id, education * ln(wealth) AS financial_status,
       (pow(income, 0.3026418664067109::DOUBLE) - 1) / 0.3026418664067109::DOUBLE AS income_bc,
       (pow(wealth, 0.1336735055366279::DOUBLE) - 1) / 0.1336735055366279::DOUBLE AS wealth_bc
FROM (SELECT id, if(isfinite(financial_education), financial_education, NULL) AS education,
             if(isfinite(income) AND income >= 0, income, NULL) AS income,
             if(isfinite(wealth) AND wealth > 0, wealth, NULL) AS wealth
      FROM needs)
